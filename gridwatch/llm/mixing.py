"""Mixing sources to target weights, by a low-discrepancy schedule over equal blocks of words.

The mix is a sequence of slots.  Slot k takes the source in whose share of the line from 0 to 1 the k-th multiple of
the golden ratio falls, so that every stretch of the mix has nearly the target proportions.  The words of a source, in
shuffled order of its documents, are cut into equal blocks; its first slot takes the first block, its second the
second, and after the last block it starts again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridwatch.llm.positions import CELLS, running_total, source_key
from gridwatch.llm.texts import SPACE, n_words, read_corpus
from gridwatch.session import materialize

#: Sources in code point order take these weights in turn.
WEIGHTS = (1, 2, 3)
#: No document is used more often than this.
MOST_REPEATS = 3
#: Words of a block, at most.
BLOCK_WORDS = 1024
#: Blocks in a source, and in what is taken of it, at least, so that one slot is a small part of either.
LEAST_BLOCKS = 512
SEED = 11

GOLDEN = (math.sqrt(5) - 1) / 2
_LOW = 1 << 20
_GOLDEN_HIGH = 0.607787409740351  # the fractional part of 2**20 * GOLDEN
_SLOTS_PER_CELL = 1 << 14
_SHARE_CELLS = 1024


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Per source (``_source``) its ``source_size`` and ``target`` in words; the targets add up to all words.

    ``sized`` has _source and size.  Words are shared by weight, but no source gets more than ``most`` times its own;
    what it can't take is shared by the others.  One row per source: sources are few, so one task ranks them.
    """
    by_name, by_fill = Window.orderBy("_source"), Window.orderBy("_fill", "_source")
    cycle = F.array(*(F.lit(float(weight)) for weight in weights))
    sources = (
        sized.groupBy("_source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("_most", F.col("source_size") * float(most))
        .withColumn("_fill", F.col("_most") / F.col("_weight"))
    )
    # In the order of _fill, each source is full if its equal share of what the earlier ones left exceeds its most.
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum("_most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    open_weight = F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = sources.withColumn("_level", left / open_weight)
    full = F.col("_fill") <= F.col("_level")
    final = F.min(F.when(~full, F.struct("_fill", "_source", "_level"))).over(Window.partitionBy())["_level"]
    target = F.when(full, F.col("_most")).otherwise(final * F.col("_weight"))
    return level.select("_source", "source_size", target.alias("target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS, most: int = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """The sources with the words of one block (``_length``), and the slots: slot, _source, round, block."""
    spark = targets.sparkSession
    fewest = F.least("source_size", F.floor("target"))
    length = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(fewest / LEAST_BLOCKS))).cast("bigint")
    needed = F.col("target") * F.col("_blocks") / F.col("source_size")
    by_name = Window.orderBy("_source")
    shares = (
        targets.where("source_size > 0")
        .withColumn("_length", length)
        .withColumn("_blocks", F.expr("(source_size + _length - 1) div _length"))
        .withColumn("_to", F.sum(needed).over(by_name))
        .withColumn("_from", F.coalesce(F.lag("_to").over(by_name), F.lit(0.0)))
    )
    sources = materialize(shares, "sources")
    slots = math.ceil(sources.agg(F.max("_to")).first()[0] or 0)
    unit = F.lit(float(max(slots, 1)))
    low, high = (F.col("_from") / unit).alias("_low"), (F.col("_to") / unit).alias("_high")
    last = F.col("_to") == F.max("_to").over(Window.partitionBy())
    lines = sources.select("_source", "_blocks", low, F.when(last, F.lit(2.0)).otherwise(high).alias("_high"))
    # The line is cut into cells, so that points meet their source by an equal key instead of a range.
    lines = lines.withColumn("_part", F.explode(F.sequence(_share_cell("_low"), _share_cell("_high"))))
    points = spark.range(slots).withColumnRenamed("id", "slot").withColumn("_point", _golden_point(F.col("slot")))
    chosen = points.withColumn("_part", _share_cell("_point")).join(lines, "_part")
    chosen = chosen.where("_point >= _low and _point < _high").select("slot", "_source", "_blocks")
    ranked = running_total(
        chosen.withColumn("_cell", F.expr(f"slot div {_SLOTS_PER_CELL}")),
        ["_source"], "_cell", ["slot"], F.lit(1), "_rank",
    )
    turns = ranked.withColumn("round", F.expr("_rank div _blocks")).withColumn("block", F.expr("_rank % _blocks"))
    return sources, turns.where(F.col("round") < most).select("slot", "_source", "round", "block")


def _share_cell(point: str) -> Column:
    return F.least(F.floor(F.col(point) * _SHARE_CELLS), F.lit(_SHARE_CELLS - 1)).cast("int")


def _golden_point(slot: Column) -> Column:
    """The fractional part of slot * golden ratio; the halves of the number keep it exact beyond 10**12 slots."""
    high, low = F.floor(slot / _LOW), slot % _LOW
    return (high * F.lit(_GOLDEN_HIGH) + low * F.lit(GOLDEN)) % 1.0


def _place_columns() -> list[Column]:
    """Key of the source, size in words and shuffled place, from doc_id, source and text."""
    shuffled = F.xxhash64(F.lit(SEED), "doc_id", "text")
    return [
        source_key(F.col("source")).alias("_source"),
        n_words(F.col("text")).alias("size"),
        shuffled.alias("_shuffled"),
        F.pmod(F.xxhash64(shuffled), F.lit(CELLS)).cast("int").alias("_cell"),
    ]


_ORDER = ["_shuffled", "doc_id", "size"]


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix documents (doc_id, text, source; other columns are ignored).  Returns three tables:

    - pieces, the mix itself: slot, round, doc_id, first_word and n_words, and the document's place in its source;
    - documents with ``size`` in words and their place; null and empty texts have size 0 and no piece;
    - sources with source_size and target.
    """
    sized = materialize(docs.select("doc_id", *_place_columns()), "sized")
    targets = materialize(source_targets(sized, weights), "targets")
    sources, slots = schedule(targets)
    placed = running_total(sized, ["_source"], "_cell", _ORDER, F.col("size"), "_start")
    cut = placed.where("size > 0").join(sources.select("_source", "_length"), "_source")
    blocks = F.sequence(F.expr("_start div _length"), F.expr("(_start + size - 1) div _length"))
    parts = (
        cut.withColumn("block", F.explode(blocks))
        .withColumn("first_word", F.greatest(F.lit(0), F.col("block") * F.col("_length") - F.col("_start")))
        .withColumn(
            "n_words",
            F.least(F.col("size"), (F.col("block") + 1) * F.col("_length") - F.col("_start")) - F.col("first_word"),
        )
    )
    pieces = parts.join(slots, ["_source", "block"]).select(
        "slot", "round", "doc_id", "first_word", "n_words", "size", "_source", "_start", "_cell", "_shuffled"
    )
    return pieces, placed, targets


def mixed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    pieces, placed, targets = mix(read_corpus(spark, folder))
    # Documents with words start at different places of their source; empty ones share a place and take nothing.
    taken = pieces.groupBy("_source", "_start").agg(F.sum("n_words").alias("taken"))
    taken = taken.withColumn("_filled", F.lit(True))
    return (
        placed.withColumn("_filled", F.col("size") > 0)
        .join(taken, ["_source", "_start", "_filled"], "left")
        .join(targets, "_source")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row each time a document is used.

    A source's documents are used front to back, so one row per source, where its last slot ended, tells how often each
    document is used, and the texts need no shuffle.  The document in which the last slot ended is used up to that
    word; if rows repeat it exactly, all of them are.  Documents without words are never used.
    """
    pieces, _, _ = mix(docs)
    end = F.struct("round", F.struct("_cell", *_ORDER).alias("at"), F.expr("first_word + n_words").alias("words"))
    ends = pieces.groupBy("_source").agg(F.max_by(end, F.struct("round", "_start", "first_word")).alias("_end"))
    place, last = F.struct("_cell", *_ORDER), F.col("_end.at")
    in_last_round = F.when(place < last, F.col("size")).when(place == last, F.col("_end.words")).otherwise(0)
    used = (
        docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", *_place_columns())
        .join(materialize(ends, "ends"), "_source")
        .withColumn("_use", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_end.round"))))
        .withColumn("_words", F.when(F.col("_use") < F.col("_end.round"), F.col("size")).otherwise(in_last_round))
        .where("_words > 0")
    )
    spaced_words = F.split("_row.text", f"(?<!{SPACE}|^)(?={SPACE})")  # each word with the white space before it
    begun = F.array_join(F.slice(spaced_words, F.lit(1), F.col("_words").cast("int")), "")
    cut = {"text": begun, "n_chars": F.char_length(begun).cast("bigint")}
    whole = F.col("_words") == F.col("size")
    return used.select(
        *(
            F.when(whole, F.col(f"_row.`{name}`")).otherwise(cut[name]).alias(name) if name in cut else f"_row.`{name}`"
            for name in docs.columns
        )
    )
