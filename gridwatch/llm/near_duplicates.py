"""Near-duplicates by SimHash, found through Golay-code keys.

A document's 64-bit fingerprint takes each bit from the majority of its shingles' hashes; texts that share most
shingles differ in few bits.  To find fingerprints at most ``MOST_BITS`` apart without comparing all, the 64 bits are
cut into three segments.  With two wrong bits at least one segment is exact, and any other has at most two.  The
perfect (23, 12) Golay code turns a segment into a few codeword numbers such that segments up to two bits apart share
one.  An exact segment with a codeword number of the next one is a key; fingerprints that share a key are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.llm.components import connected_components
from gridwatch.llm.texts import ASCII_LOWER, map_texts, read_corpus
from gridwatch.session import materialize

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
#: First bit and width of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the (23, 12) Golay code.
GENERATOR = 0b110001110101
#: A key's fingerprints are compared pairwise up to this many; beyond it each looks up all its near values instead.
PAIRWISE = 2000


def _fingerprints():
    import numpy as np
    import xxhash

    def fingerprint(text: str | None) -> int:
        words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
        if not words:
            return 0
        joined = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words])
        width = min(SHINGLE_WORDS, len(words))
        starts = np.concatenate([[0], ends[:-1]])[: len(words) - width + 1].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist(), strict=True)]
        ones = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 65536):
            bits = np.array(hashes[at : at + 65536], "<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(bits, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])

    return lambda texts: ((fingerprint(text),) for text in texts)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Replace the column ``text`` by ``simhash``, the fingerprint as a signed long; texts without words have 0."""
    return map_texts(docs, _fingerprints, "simhash bigint")


def _remainder(values):
    """The remainder of 23-bit values divided by the generator, which only depends on the bits in error."""
    import numpy as np

    left = values.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


def golay_numbers():
    """A function giving the codeword numbers of 23-bit values: six columns, -1 where there are fewer.

    They belong to the codewords within four bits.  Every value has one codeword within three bits; only a value exactly
    three bits away from it has more, five at a distance of four.
    """
    import numpy as np

    errors = np.array([sum(1 << bit for bit in bits) for size in range(5) for bits in combinations(range(23), size)])
    patterns = np.full((2048, 6), -1)
    for error, remainder in zip(errors.tolist(), _remainder(errors).tolist(), strict=True):
        patterns[remainder, int((patterns[remainder] >= 0).sum())] = error

    def numbers(values):
        found = patterns[_remainder(values)]
        return np.where(found >= 0, (values[:, None] ^ found) >> 11, -1)  # the upper 12 bits tell codewords apart

    return numbers


def _with_keys(fingerprints: DataFrame) -> DataFrame:
    """One row (key, simhash) per key of each fingerprint; 5.3 keys per segment on average."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        numbers = golay_numbers()
        for batch in batches:
            for at in range(0, batch.num_rows, 65536):
                simhash = batch.column(0).slice(at, 65536).to_numpy(zero_copy_only=False).astype(np.int64)
                value = simhash.view(np.uint64)
                parts = [(value >> np.uint64(a) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
                for segment, exact in enumerate(parts):
                    near = numbers(parts[(segment + 1) % 3])
                    row, column = np.nonzero(near >= 0)
                    key = (segment << 34) | (exact[row] << 12) | near[row, column]
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(simhash[row])], ["key", "simhash"])

    return fingerprints.select("simhash").mapInArrow(run, "key bigint, simhash bigint")


def _links_in_group(values):
    """Links between the different fingerprints of one key: pairs at most ``MOST_BITS`` apart.

    A large group is not compared pairwise: each value's neighbours, all values up to two bits away, are looked up in
    the sorted group, which takes time in proportion to its size.
    """
    import numpy as np

    if len(values) <= PAIRWISE:
        for at in range(0, len(values), 256):
            apart = np.bitwise_count(values[at : at + 256, None] ^ values[None, :])
            first, second = np.nonzero(apart <= MOST_BITS)
            later = first + at < second
            yield values[first[later] + at], values[second[later]]
        return
    ordered = np.sort(values)
    one = np.uint64(1) << np.arange(64, dtype=np.uint64)
    flips = np.unique(np.concatenate([one, (one[:, None] | one[None, :]).ravel()]))
    for flip in flips:
        other = ordered ^ flip
        place = np.minimum(np.searchsorted(ordered, other), len(ordered) - 1)
        found = (ordered[place] == other) & (ordered < other)
        yield ordered[found], other[found]


def _links(keyed: DataFrame) -> DataFrame:
    """Links (a, b) between fingerprints that share a key; rows of a key come together and in order."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        def linked(keys, values):
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            for size in np.unique(sizes[sizes > 1]):
                first = starts[sizes == size]
                if size <= 8:  # most groups: compare place by place over all groups of the size
                    for a in range(size):
                        for b in range(a + 1, size):
                            x, y = values[first + a], values[first + b]
                            near = (np.bitwise_count(x ^ y) <= MOST_BITS) & (x != y)
                            yield x[near], y[near]
                else:
                    for at in first:
                        yield from _links_in_group(np.unique(values[at : at + size]))

        rest = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in _and_then_none(batches):
            if batch is None:
                keys, values, whole = *rest, len(rest[0])
            else:
                own = [column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns]
                keys, values = np.concatenate([rest[0], own[0]]), np.concatenate([rest[1], own[1].view(np.uint64)])
                whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
                rest = keys[whole:], values[whole:]
            if whole:
                for a, b in linked(keys[:whole], values[:whole]):
                    if len(a):
                        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

    return keyed.mapInArrow(run, "a bigint, b bigint")


def _and_then_none(batches):
    yield from batches
    yield None


def group_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The groups of fingerprints (simhash) linked by steps of at most ``MOST_BITS`` bits: node, component.

    Fingerprints without a near one are left out.
    """
    keyed = _with_keys(fingerprints.select("simhash").distinct())
    together = keyed.repartition("key").sortWithinPartitions("key")
    return connected_components(_links(together).distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document (``key``, text; other columns are ignored) its key, ``simhash`` and ``component_id``.

    The component is the smallest key among all documents reachable over near fingerprints, itself included; null keys
    are passed over, and a group without any other has a null component.  Texts without words form one group.
    """
    marked = materialize(fingerprint_documents(docs.select(F.col(key).alias("_id"), "text")), "fingerprints")
    different = materialize(marked.groupBy("simhash").agg(F.min("_id").alias("_least")), "fingerprints")
    groups = group_fingerprints(different)
    rooted = different.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "_root", F.coalesce("component", "simhash")
    )
    least = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    named = rooted.select("simhash", "_root").join(least, "_root").select("simhash", "component_id")
    return marked.join(named, "simhash").select(F.col("_id").alias(key), "simhash", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, folder))
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate group, the one that comes first in ``docs``; columns stay as they are.

    Rows get numbers of their own, written with them, so null and repeated ids and repeated rows make no difference.
    """
    numbered = materialize(
        docs.select(F.struct(*docs.columns).alias("_row"), F.monotonically_increasing_id().alias("_number")), "numbered"
    )
    groups = near_duplicate_groups(numbered.select("_number", "_row.text"), "_number")
    first = groups.where("_number = component_id").select("_number")
    return numbered.join(first, "_number", "left_semi").select("_row.*")
