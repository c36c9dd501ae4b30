"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest; nothing else is cut.  Pieces are taken from the
longest to the shortest, and each goes where it leaves the least room.  A binary tree over the room left, 0 to the
sequence length, finds that sequence in as many steps as the length has bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.llm.texts import map_texts, read_corpus
from gridwatch.llm.tokens import tokenizer_json, worker_encoder
from gridwatch.session import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: Pieces that one task packs, about.  Each task leaves less than one sequence of room in all, so larger is tighter.
TASK_PIECES = 1 << 16


def best_fit(lengths, capacity: int = SEQUENCE_TOKENS):
    """Pack ``lengths`` (each 1 to ``capacity``): arrays of the sequence number and the offset of each."""
    import numpy as np

    leaves = 1 << capacity.bit_length()
    open_below = [0] * (2 * leaves)  # per node of the tree, how many of its leaves have an open sequence
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0

    def count(room: int, change: int) -> None:
        node = leaves + room
        while node:
            open_below[node] += change
            node >>= 1

    for at in np.argsort(-np.asarray(lengths), kind="stable").tolist():
        length = int(lengths[at])
        # The first open leaf at or after ``length``: up until a right neighbour has one, then down to its leftmost.
        node = leaves + length
        if not open_below[node]:
            while node > 1 and (node & 1 or not open_below[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if open_below[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            chosen = by_room[room].pop()
            if not by_room[room]:
                count(room, -1)
        else:
            room, chosen, used = capacity, used, used + 1
        sequence[at], offset[at] = chosen, capacity - room
        if room > length:
            if not by_room[room - length]:
                count(room - length, 1)
            by_room[room - length].append(chosen)
    return sequence, offset


def tokenize_pieces(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Replace the column ``text`` by one row per piece: piece, start, length, ids.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers.  Every document ends with ``end_id``, so null and empty texts have one piece of length 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # 1 to 2 MB
    step = 4 * SEQUENCE_TOKENS

    def make():
        encoder, end = worker_encoder(shared.value), end_id.to_bytes(4, "little")

        def pieces(text):
            ids = encoder.encode(text or "") + end
            return ([(at // 4, min(step, len(ids) - at) // 4, ids[at : at + step]) for at in range(0, len(ids), step)],)

        return lambda texts: map(pieces, texts)

    found = map_texts(docs, make, "_pieces array<struct<start: bigint, length: bigint, ids: binary>>")
    kept = [name for name in docs.columns if name != "text"]
    return found.select(*kept, F.posexplode("_pieces").alias("piece", "_piece")).select(*kept, "piece", "_piece.*")


def pack(pieces: DataFrame) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``SEQUENCE_TOKENS``.

    Rows are dealt out at random in groups of about ``TASK_PIECES``, and each group fills sequences of its own.
    """
    rows = materialize(pieces.withColumn("_number", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(rows.count() / TASK_PIECES))
    lengths = rows.select("_number", "length", F.pmod(F.xxhash64("_number"), F.lit(groups)).alias("_group"))

    def run(group):
        group = group.sort_values("_number")
        sequence, offset = best_fit(group["length"].to_numpy())
        return group[["_number"]].assign(sequence_id=(group["_group"].to_numpy() << 32) + sequence, offset=offset)

    placed = lengths.groupBy("_group").applyInPandas(run, "_number bigint, sequence_id bigint, offset bigint")
    return rows.join(placed, "_number").drop("_number")


def packed_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokenize and pack all documents; one row per piece, with its place in its document and in its sequence.

    The ids are given as their CRC-32; ``pack_documents`` returns them.
    """
    packed = pack_documents(spark, read_corpus(spark, folder), folder, tokenizers)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` (doc_id, text; other columns are ignored).

    One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.  A sequence is the ids of its pieces in the
    order of their offsets.
    """
    pieces = tokenize_pieces(docs.select("doc_id", "text"), tokenizer_json(VOCABULARY, tokenizers))
    return pack(pieces)
