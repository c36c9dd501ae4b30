"""A token store with random access: directly addressable codes in Parquet.

Token ids are cut into bytes.  The lowest byte of every id is level 0; a bitmap marks the ids that go on, and their next
bytes are level 1, and so on.  Counting the bitmap's ones before a place gives the place in the next level; a directory
of counts every ``RANK_BITS`` bits makes that quick.  So any single token can be read without decoding others, and
frequent small ids take one byte.

The store is a table of segments, runs of documents in ascending id order with some hundred thousand tokens each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from gridwatch.llm.texts import read_corpus
from gridwatch.llm.tokens import tokenizer_json, worker_encoder
from gridwatch.session import materialize

RANK_BITS = 512
#: A segment ends with the document that brings it to this many tokens.
SEGMENT_TOKENS = 1 << 18
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"

SEGMENT = (
    "part int, segment int, start bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "levels array<struct<bytes: binary, goes_on: binary, ranks: binary>>"
)


def encode_levels(ids) -> list[dict[str, bytes]]:
    """The levels of an array of ids."""
    import numpy as np

    levels, left = [], np.asarray(ids, "<u4")
    while len(left) or not levels:
        more = left > 255
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype="<u4") if len(more) else more[:0]
        ranks = np.concatenate([[0], np.cumsum(blocks)])[: max(len(blocks), 1)].astype("<u4")
        levels.append({"bytes": left.astype(np.uint8).tobytes(), "goes_on": bits.tobytes(), "ranks": ranks.tobytes()})
        left = left[more] >> 8
    return levels


def decode_levels(levels):
    """All ids of a segment, as an array."""
    import numpy as np

    ids = np.zeros(0, "<u4")
    for level in reversed(levels):
        own = np.frombuffer(level["bytes"], np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(level["goes_on"], np.uint8), count=len(own), bitorder="little").astype(bool)
        own[more] |= ids << 8
        ids = own
    return ids


def token_at(levels, place: int) -> int:
    """The id at ``place`` of a segment, read without decoding any other."""
    import numpy as np

    token, shift = 0, 0
    for level in levels:
        token |= level["bytes"][place] << shift
        shift += 8
        if not level["goes_on"][place >> 3] >> (place & 7) & 1:
            break
        block = place // RANK_BITS
        before = int.from_bytes(level["goes_on"][block * RANK_BITS // 8 : (place >> 3) + 1], "little")
        before &= (1 << (place - block * RANK_BITS)) - 1
        place = int(np.frombuffer(level["ranks"], "<u4")[block]) + before.bit_count()
    return token


def write_token_store(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode the documents (doc_id, text), write the store to the shared checkpoint folder and return it.

    ``vocabulary`` is a tokenizer's JSON text.  Every document ends with ``end_id``; a null text has only that.
    Documents are in ascending id order, null ids first; documents with the same id are in the order of their texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # 1 to 2 MB
    segment_type = StructType.fromDDL(SEGMENT)

    def run(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(segment_type)
        encoder, end = worker_encoder(shared.value), np.array([end_id], "<u4").tobytes()
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, encoded, size = [], [], 0

        def finish():
            levels = encode_levels(np.frombuffer(b"".join(encoded), "<u4"))
            row = (part, segment, start, doc_ids, [len(x) // 4 for x in encoded], levels)
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema, strict=True)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                doc_ids.append(doc_id.as_py())
                encoded.append(encoder.encode(text.as_py() or "") + end)
                size += len(encoded[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield finish()
                    segment, start, doc_ids, encoded, size = segment + 1, start + size, [], [], 0
        if doc_ids:
            yield finish()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    return materialize(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, SEGMENT), "tokens")


def read_documents(store: DataFrame) -> DataFrame:
    """Per document of a store: doc_id, start (tokens of all documents before it), n_tokens, ids (little-endian unsigned
    32-bit numbers)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    parts = store.select("part", F.expr("aggregate(lengths, 0L, (a, b) -> a + b)").alias("_size")).groupBy("part")
    firsts = parts.agg(F.sum("_size").alias("_size")).select(
        "part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")
    )

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, lengths = decode_levels(row["levels"]), np.array(row["lengths"])
                ends = np.cumsum(lengths)
                texts = [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(texts), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    ["part", "doc_id", "_start", "n_tokens", "ids"],
                )

    read = store.mapInArrow(run, "part int, doc_id bigint, _start bigint, n_tokens bigint, ids binary")
    return read.join(F.broadcast(firsts), "part").select("doc_id", F.expr("_before + _start").alias("start"), "n_tokens", "ids")


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token store of all documents, read it back and give each document's place, length and checksum.

    ``tokenizers`` is the folder of the vocabulary files; see ``tokenizer_json``.
    """
    store = write_token_store(read_corpus(spark, folder), tokenizer_json(VOCABULARY, tokenizers))
    return read_documents(store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
