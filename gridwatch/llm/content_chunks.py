"""Document fingerprints from content-defined chunks.

A rolling gear hash over a text's bytes decides where chunks end, so the same passage gives the same chunks wherever it
stands.  Sizes are normalised: an end needs a rarer hash before the usual chunk size and a more common one after it.
The fingerprint is the set of the chunks' digests with their lengths; how much of the smaller text two fingerprints
share tells how far one text contains the other.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridwatch.llm.texts import read_corpus

#: Least, usual and greatest bytes of a chunk.
LEAST, USUAL, MOST = 8, 32, 128
#: Upper hash bits that must be zero for an end before and after the usual size.
BITS_BEFORE, BITS_AFTER = 5, 3
SEED = 5

COMPARISON = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def chunker():
    """A function from bytes to the ends of their chunks."""
    import numpy as np

    gear = np.random.default_rng(SEED).integers(0, 1 << 16, 256, np.uint16)

    def ends(data: bytes) -> list[int]:
        # The hash after byte i is the sum of gear[byte i - k] << k; 16 bits hold the last 16 bytes.
        rolled = gear[np.frombuffer(data, np.uint8)]
        for width in (1, 2, 4, 8):
            rolled[width:] += rolled[:-width] << np.uint16(width)
        common = np.flatnonzero(rolled < 1 << (16 - BITS_AFTER)) + 1
        rare = (common[rolled[common - 1] < 1 << (16 - BITS_BEFORE)]).tolist()
        common = common.tolist()
        found, start, size = [], 0, len(data)
        while start < size:
            at = bisect_left(rare, start + LEAST)
            if at < len(rare) and rare[at] < start + USUAL:
                start = rare[at]
            else:
                at = bisect_left(common, start + USUAL)
                start = min(common[at] if at < len(common) else size, start + MOST, size)
            found.append(start)
        return found

    return ends


def fingerprinter():
    """A function from a text to its fingerprint: chunk digests (int) with the lengths of the chunks."""
    import xxhash

    ends, digest = chunker(), xxhash.xxh32_intdigest

    def fingerprint(text: str) -> dict[int, int]:
        data, start, chunks = text.encode("utf-8", "surrogatepass"), 0, {}
        for end in ends(data):
            chunk = data[start:end]
            chunks[digest(chunk)] = len(chunk)
            start = end
        return chunks

    return fingerprint


def containment(one: dict[int, int], other: dict[int, int]) -> float:
    """The part, 0 to 1, of the smaller fingerprint's length that the other one shares; two empty ones share all."""
    least = min(sum(one.values()), sum(other.values()))
    if not least:
        return float(not one and not other)
    return min(1.0, sum(one[digest] for digest in one.keys() & other.keys()) / least)


def written(fingerprint: dict[int, int]) -> str:
    """The fingerprint as text: per chunk its digest and length in hexadecimal digits, in ascending order."""
    return "".join([f"{digest:08x}{length:02x}" for digest, length in sorted(fingerprint.items())])


def _in_ranges(docs: DataFrame) -> DataFrame:
    """Deal documents (doc_id, text) to one partition per range of ids, descending, in order.

    Each range also gets the first document of the next one, marked ``extra``, and the last range the very first
    document, so that every document meets the next one without a global sort.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = [at / ranges for at in range(1, ranges)] or [0.5]
    found = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, parts)), F.lit(10_000))).first()[0]
    splits = sorted(set(found or []))[: ranges - 1]

    def place(column: Column) -> Column:  # 0 for the largest ids; null ids come last
        edges = F.array(*map(F.lit, splits)).cast("array<bigint>")
        return F.coalesce(F.size(F.filter(edges, lambda edge: edge >= column)), F.lit(len(splits)))

    at = F.when(F.col("doc_id").isNull(), len(splits)).otherwise(place(F.col("doc_id"))).cast("int")
    ranged = docs.withColumn("_range", at)
    firsts = sorted(ranged.groupBy("_range").agg(F.max("doc_id").alias("first")).collect())  # one row per range
    own = F.struct(F.col("_range"), F.lit(False).alias("extra"))
    copies = F.array(own)
    if len(firsts) > 1:
        before = [firsts[-1], *firsts[:-1]]
        known = F.array(*(F.lit(row["first"]) for row in firsts)).cast("array<bigint>")
        target = F.element_at(F.array(*(F.lit(row["_range"]) for row in before)), F.col("_first").cast("int"))
        ranged = ranged.withColumn("_first", F.coalesce(F.array_position(known, F.col("doc_id")), F.lit(0)))
        extra = F.struct(target.alias("_range"), F.lit(True).alias("extra"))
        copies = F.when(F.col("_first") > 0, F.array(own, extra)).otherwise(copies)
    dealt = ranged.select("doc_id", "text", F.explode(copies).alias("_to")).select("doc_id", "text", "_to.*")
    together = dealt.repartitionById(ranges, F.col("_range"))
    order = [F.col("extra"), F.col("doc_id").desc_nulls_last(), F.col("text")]
    return together.sortWithinPartitions(*order).select("doc_id", "text", "extra")


def with_next_text(docs: DataFrame, compute, schema: str) -> DataFrame:
    """Run ``compute()`` per partition: a function from (doc_id, text, next text) to a row of ``schema``.

    The next document is the one with the next smaller id; after the smallest comes the largest.  Null ids come last
    and documents of one id in the order of their texts.  A null text counts as an empty one.
    """
    returned = StructType.fromDDL(schema)

    def pairs(batches):
        first = held = None
        over = False
        for batch in batches:
            for doc_id, text, extra in zip(*batch.columns, strict=True):
                if over:
                    continue
                now = doc_id.as_py(), text.as_py() or ""
                first = first or now
                if held:
                    yield *held, now[1]
                held, over = now, extra.as_py()  # an extra document is the start of the next range
        if held and not over:
            yield *held, first[1]

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        work, fields = compute(), to_arrow_schema(returned)
        rest = pairs(batches)
        while rows := [work(*pair) for pair in islice(rest, 256)]:
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), fields, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, fields.names)

    return _in_ranges(docs.select("doc_id", "text")).mapInArrow(run, returned)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document (doc_id, text) and an edited copy, to see how well fingerprints recognise edits.

    The edited copy's last third is replaced by the start of the next document (see ``with_next_text``).  Returns
    doc_id, n_chars, edited_sha256, both fingerprints, and the containment between the document's fingerprint and that
    of the edited copy (``near_edited``) and of the next document (``near_next``).
    """

    def compute():
        fingerprint, last = fingerprinter(), ("", {})

        def compare(doc_id, text, following):
            nonlocal last
            own = last[1] if last[0] == text else fingerprint(text)
            last = following, fingerprint(following)  # the next call's own text
            kept = len(text) - len(text) // 3
            edited = text[:kept] + following[: len(text) - kept]
            changed = fingerprint(edited)
            digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
            near = containment(own, changed), containment(own, last[1])
            return doc_id, len(text), digest, written(own), written(changed), *near

        return compare

    return with_next_text(docs, compute, COMPARISON)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return compare_with_edits(read_corpus(spark, folder))
