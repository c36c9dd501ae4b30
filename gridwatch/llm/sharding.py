"""Sharding by proportional interleaving: every shard holds each source in the proportion of the whole corpus.

The rows of each source are shuffled and ranked.  Ordering all rows by rank / size of the source spreads every source
evenly over the whole order, so equal cuts of it all have the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.llm.positions import CELLS, running_total, source_key
from gridwatch.llm.texts import read_corpus
from gridwatch.session import materialize

SHARDS = 40
SEED = 7


def interleave(rows: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within it) to rows with the columns doc_id, source.

    Shards differ by one row at most.  A null source is a source of its own.  Rows equal in doc_id are put in the
    order of their hashed columns; rows equal in every column are alike, so it does not matter which comes first.
    Columns named shard or slot are replaced; all others stay.  A last column ``_number`` has no part in the shuffle.
    """
    shuffled = (
        rows.withColumn("_source", source_key(F.col("source")))
        .withColumn("_shuffled", F.xxhash64(F.lit(seed), *(c for c in rows.columns if c != "_number")))
        .withColumn("_cell", F.pmod(F.xxhash64("_shuffled"), F.lit(CELLS)).cast("int"))
    )
    order = ["_shuffled", *(c for c, kind in rows.dtypes if not kind.startswith("map"))]
    ranked = running_total(shuffled, ["_source"], "_cell", order, F.lit(1), "_rank")
    sizes = ranked.groupBy("_source").agg(F.count("*").alias("_size"))
    fraction = (2 * F.col("_rank") + 1) / (2 * F.col("_size"))
    spread = (
        ranked.drop("_cell")
        .join(sizes, "_source")
        .withColumn("_fraction", fraction)
        .withColumn("_cell", F.floor(fraction * CELLS).cast("int"))
    )
    # Sources tie at equal fractions; their hash keeps the order from always starting with the same one by name.
    placed = running_total(
        spread.withColumn("_tie", F.xxhash64("_source")), [], "_cell", ["_fraction", "_tie", "_source"], F.lit(1), "_at"
    )
    total = max(rows.count(), 1)
    shard = F.expr(f"cast(_at * {shards} div {total} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    kept = [name for name in rows.columns if name not in ("shard", "slot")]
    return placed.withColumn("shard", shard).withColumn("slot", F.col("_at") - first).select(*kept, "shard", "slot")


def _sized(docs: DataFrame, *more: str) -> DataFrame:
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    size = (F.octet_length(text) + 16).cast("bigint")
    return docs.select("doc_id", "source", size.alias("size"), F.crc32(text).alias("text_crc32"), *more)


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write documents (doc_id, source, text and any others) as one folder per shard, in slot order.

    They get the places that ``shard_documents`` gives.  Rows are numbered, and the numbers written with them, so null
    and repeated ids make no difference.  A large shard becomes several ordered files.  ``path`` must not exist yet.
    """
    numbered = materialize(
        docs.select(F.struct(*docs.columns).alias("_row"), F.monotonically_increasing_id().alias("_number")), "numbered"
    )
    rows = numbered.select("_row.doc_id", "_row.source", "_row.text", "_number")
    placed = interleave(_sized(rows, "_number"), shards).select("_number", "shard", "slot")
    kept = [F.col(f"_row.`{name}`") for name in docs.columns if name not in ("shard", "slot")]
    found = numbered.join(placed, "_number").select(*kept, "shard", "slot")
    ordered = found.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """The shard and slot of every document, with its size (UTF-8 bytes and 16 more) and the CRC-32 of its text."""
    sized = _sized(read_corpus(spark, folder))
    return interleave(sized, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
