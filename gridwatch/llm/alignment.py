"""Align the tokens of two vocabularies, and count which tokens go together across a corpus.

Both vocabularies cut the same bytes, so tokens are compared by where they end.  A batch of documents becomes two flat
Arrow tables of tokens; ends are sums of byte lengths within each document, and a full outer join on document and end
gives every cut that either vocabulary makes.  Between two cuts lies exactly one token of each, so every row of the join is
one pair of overlapping tokens, and a cut that both make closes a group.

How many documents hold a pair is counted per block of documents and summed over the blocks by Spark.  The sums are joined
back to the blocks, where each pair is asked for once, however many of the block's documents have it.  A block is stored as
one row per document and one per pair, and put together again one at a time, so memory does not grow with their number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from gridwatch.llm.texts import read_corpus
from gridwatch.llm.tokens import kept_in_worker, tokenizer_json
from gridwatch.session import materialize

FIRST = "byte_bpe_50k.json"
SECOND = "piece_bpe_32k.model"
#: How the first vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are aligned together up to about this many characters.
STEP_CHARS = 1 << 20
#: A block of documents ends when they have this many pairs, each counted once per document.
BLOCK_PAIRS = 1 << 21
#: A pair of ids is written as the first times this plus the second.
PAIR = 1 << 16

DOCUMENT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
#: Rows of documents have no ``place``, ``pair`` and ``n_docs``; rows of pairs have only these.
BLOCK = f"block bigint, doc_id bigint, {DOCUMENT}, places array<int>, times array<int>, place int, pair bigint, n_docs bigint"


def _sign_bytes() -> dict[str, int]:
    """The byte behind each sign of a byte-level vocabulary: visible ones stand for themselves, others from code 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


class Vocabularies:
    """Both encoders, made from the contents of their files, and the bytes of every token.

    The strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, first: str, second: bytes):
        import json

        import pyarrow as pa
        import sentencepiece
        import tiktoken

        signs, vocabulary = _sign_bytes(), json.loads(first)
        special = {token["id"] for token in vocabulary["added_tokens"]}
        ranks = {bytes(map(signs.get, t)): at for t, at in vocabulary["model"]["vocab"].items() if at not in special}
        self._first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._second = sentencepiece.SentencePieceProcessor(model_proto=second)
        spelled = {at: token for token, at in ranks.items()}
        first_bytes = [spelled.get(at, b"") for at in range(max(spelled) + 1)]
        pieces = [self._second.id_to_piece(at) for at in range(self._second.get_piece_size())]
        second_bytes = [
            bytes([int(piece[3:5], 16)]) if self._second.is_byte(at) else piece.replace("▁", " ").encode()
            for at, piece in enumerate(pieces)
        ]
        self.token_bytes = pa.array(first_bytes, pa.large_binary()), pa.array(second_bytes, pa.large_binary())
        numbers = range(max(len(first_bytes), len(second_bytes)))
        self.n_numbers = len(numbers)
        #: Every id in decimal, with each sign that may follow it.
        self.written = pa.array([f"{at}{sign}" for sign in (",", "|", ";", "") for at in numbers], pa.large_string())

    def encode(self, texts):
        """Under each vocabulary, the ids of every text with a space before it; the second adds that space itself."""
        return [self._first.encode_ordinary(f" {text}") for text in texts], self._second.encode(texts, num_threads=1)


def _slices(array, ends) -> list[bytes]:
    """The contents of a string or binary array, joined within each run of elements that ends before ``ends``."""
    import numpy as np

    places = np.frombuffer(array.buffers()[1], np.int64)[: len(array) + 1] if len(array) else np.zeros(1, np.int64)
    cuts = places[np.concatenate([[0], ends])].tolist()
    data = memoryview(array.buffers()[2] or b"")
    return [bytes(data[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def align_texts(texts, vocabularies: Vocabularies):
    """Align the tokens of each text: a list of tuples as in ``DOCUMENT`` and its number of pairs, and two arrays with the different pairs of each
    text, one text after another, and how many links each pair has there.

    Null and empty texts, and texts that a vocabulary cannot give back byte for byte, have no tokens.
    """
    import hashlib

    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    wanted = [b" " + text.encode("utf-8", "replace") if text else None for text in texts]
    sides = vocabularies.encode([text or "" for text in texts])
    exact = np.array([text is not None for text in wanted])
    for lists, spelled in zip(sides, vocabularies.token_bytes, strict=True):
        nested = pa.array(lists, pa.list_(pa.int32()))
        joined = _slices(spelled.take(nested.flatten()), np.cumsum(pc.list_value_length(nested).to_numpy()))
        exact &= [a == b for a, b in zip(joined, wanted, strict=True)]

    tables, counts = [], []
    for name, lists, spelled in zip("ab", sides, vocabularies.token_bytes, strict=True):
        nested = pa.array([ids if good else [] for ids, good in zip(lists, exact, strict=True)], pa.list_(pa.int32()))
        ids, doc = pc.list_flatten(nested), pc.list_parent_indices(nested).to_numpy()
        ends = np.cumsum(pc.binary_length(spelled).take(ids).to_numpy())
        counts.append(pc.list_value_length(nested).to_numpy().astype(np.int64))
        before = np.concatenate([[0], ends])[np.cumsum(counts[-1]) - counts[-1]]  # bytes in front of each document
        tables.append(pa.table({"end": (doc << 40) + ends - before[doc], name: ids}))
    cuts = tables[0].join(tables[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    own_a, own_b = (cuts[name].is_valid().to_numpy() for name in "ab")
    a, b = (pc.fill_null_backward(cuts[name]).to_numpy().astype(np.int64) for name in "ab")
    doc, both = cuts["end"].to_numpy() >> 40, own_a & own_b
    n_links, n_groups = np.bincount(doc, minlength=len(texts)), np.bincount(doc[both], minlength=len(texts))

    # The groups as text: the first vocabulary's ids of a group, then the second's.
    group = np.cumsum(both) - both
    until_a, until_b = np.cumsum(own_a)[both], np.cumsum(own_b)[both]  # tokens up to the end of each group
    last = both & (np.concatenate([doc[1:], [-1]]) != doc)
    order = np.zeros(int(own_a.sum() + own_b.sum()), np.int64)
    order[np.arange(own_a.sum()) + np.concatenate([[0], until_b])[group[own_a]]] = (a + vocabularies.n_numbers * both)[own_a]
    follows = np.where(last, 3, np.where(both, 2, 0))
    order[np.arange(own_b.sum()) + until_a[group[own_b]]] = (b + vocabularies.n_numbers * follows)[own_b]
    written = _slices(vocabularies.written.take(pa.array(order)), np.cumsum(counts[0] + counts[1]))
    digests = [hashlib.sha256(groups).hexdigest() if groups else "" for groups in written]

    linked = pa.table({"doc": doc, "pair": a * PAIR + b})
    pairs = linked.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
    n_pairs = np.bincount(pairs["doc"].to_numpy(), minlength=len(texts))
    numbers = (*counts, n_groups, n_links, digests, n_pairs)
    return list(zip(*(x if x is digests else x.tolist() for x in numbers), strict=True)), pairs["pair"], pairs["count_all"]


def _steps(batches):
    """The documents (doc_id, text) of all batches, some at a time."""
    rows, chars = [], 0
    for batch in batches:
        for doc_id, text in zip(*batch.columns, strict=True):
            rows.append((doc_id.as_py(), text.as_py()))
            chars += len(rows[-1][1] or "") + 64
            if chars > STEP_CHARS:
                yield rows
                rows, chars = [], 0
    if rows:
        yield rows


def _align_blocks(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """Align documents (doc_id, text) and gather them in blocks; see ``BLOCK``.

    A block's different pairs are numbered by ``place``, and ``n_docs`` is how many of its documents have each.  A document
    has its pairs as ``places``, and the links of each as ``times``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))  # 2 MB
    block_type = StructType.fromDDL(BLOCK)

    names = [field.split()[0] for field in DOCUMENT.split(", ")]

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(block_type)
        vocabularies = kept_in_worker(shared.value, lambda: Vocabularies(*shared.value))
        block = TaskContext.get().partitionId() << 32
        doc_ids, documents, pairs, times = [], [], [], []

        def batch(n_rows, columns):
            columns = {"block": np.full(n_rows, block), **columns}
            arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n_rows, f.type) for f in schema]
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        def finish():
            found = pa.table({"pair": pa.chunked_array(pairs, pa.int64())})
            known = found.group_by("pair", use_threads=False).aggregate([([], "count_all")])
            places = pc.index_in(found["pair"], known["pair"].combine_chunks()).combine_chunks()
            links = pa.chunked_array(times, pa.int64()).cast(pa.int32()).combine_chunks()
            *numbers, n_pairs = zip(*documents, strict=True)
            ends = pa.array(np.concatenate([[0], np.cumsum(n_pairs)]), pa.int32())
            columns = dict(zip(names, numbers, strict=True), doc_id=doc_ids)
            for name, values in (("places", places), ("times", links)):
                columns[name] = pa.ListArray.from_arrays(ends, values, type=schema.field(name).type)
            yield batch(len(doc_ids), columns)
            counts = {"pair": known["pair"].to_numpy(), "n_docs": known["count_all"].to_numpy()}
            yield batch(len(known), {"place": np.arange(len(known)), **counts})

        for rows in _steps(batches):
            numbers, found, links = align_texts([text for _, text in rows], vocabularies)
            doc_ids += [doc_id for doc_id, _ in rows]
            documents += numbers
            pairs += found.chunks
            times += links.chunks
            if sum(map(len, pairs)) >= BLOCK_PAIRS:
                yield from finish()
                block, doc_ids, documents, pairs, times = block + 1, [], [], [], []
        if doc_ids:
            yield from finish()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, BLOCK)


def _score_documents(documents: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document of the blocks; ``known`` has of_block, place, n_docs and best for each pair of a block."""
    result = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"

    def score(documents, known):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        order = np.argsort(known["place"].to_numpy())
        places, times = (pc.list_flatten(documents[name]).to_numpy() for name in ("places", "times"))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(documents["places"]).to_numpy())])

        def total(name):
            values = known[name].to_numpy().astype(np.int64)[order]
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(values[places] * times)])[ends]))

        scored = documents.append_column("n_best", total("best")).append_column("count_sum", total("n_docs"))
        return scored.select([field.split()[0] for field in result.split(", ")])

    return documents.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(score, result)


def align_vocabularies(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """Align the tokens of every document (doc_id, text) under two vocabularies, given as the contents of their files.

    Returns per document: doc_id; n_a and n_b, its tokens under each; n_groups, the shortest runs of both that cover the
    same bytes; n_links, its pairs of overlapping tokens; n_best, the links whose pair is in as many documents as any of
    its first token; count_sum, over all links, the documents that hold the pair; and groups_sha256, the digest of the
    groups written as ``a1,a2|b1;a3|b2,b3``.  Documents without tokens have zeros and an empty digest (see
    ``align_texts``).  Repeated rows and ids count as documents of their own.
    """
    blocks = materialize(_align_blocks(docs, first, second), "aligned")
    asked = blocks.filter(F.col("pair").isNotNull()).select("block", "place", "pair", "n_docs")
    counted = asked.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    # A token has at most as many pairs as the other vocabulary has tokens.
    most = F.max("n_docs").over(Window.partitionBy(F.expr(f"pair div {PAIR}")))
    counted = counted.withColumn("best", F.col("n_docs") == most)
    known = asked.drop("n_docs").join(counted, "pair").select(F.col("block").alias("of_block"), "place", "n_docs", "best")
    documents = blocks.filter(F.col("pair").isNull()).drop("place", "pair", "n_docs")
    return _score_documents(documents, known)


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens of all documents; ``tokenizers`` is the folder of the vocabulary files, see ``tokenizer_json``."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], SECOND), "rb") as file:
        return align_vocabularies(read_corpus(spark, folder), tokenizer_json(FIRST, tokenizers), file.read())
