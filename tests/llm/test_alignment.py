import hashlib
import os
import random
from collections import Counter

import pytest
from corpus_rows import documents, odd_texts, prose
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridwatch.llm import alignment as A
from gridwatch.llm.tokens import tokenizer_json


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], A.SECOND), "rb") as file:
        return tokenizer_json(A.FIRST), file.read()


def tokens_of(text, first, second):
    """Two lists of (id, start, end) from the plain tokenizers, or none."""
    if not text:
        return [], []
    signs = A._sign_bytes()
    spelled = [
        [(at, bytes(signs[c] for c in first.id_to_token(at))) for at in first.encode(" " + text, add_special_tokens=False).ids],
        [(at, bytes([int(p[3:5], 16)]) if second.is_byte(at) else p.replace("▁", " ").encode()) for at in second.encode(text) for p in [second.id_to_piece(at)]],
    ]
    placed = []
    for side in spelled:
        if b"".join(token for _, token in side) != b" " + text.encode():
            return [], []
        end = 0
        placed.append([(at, end, end := end + len(token)) for at, token in side])
    return placed


def expected(rows, files):
    """Every pair of tokens of a document compared with every other."""
    first, second = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    found = []
    for doc_id, text in rows:
        a, b = tokens_of(text, first, second)
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ";".join(
            "|".join(",".join(str(x) for x, _, e in side if low < e <= high) for side in (a, b))
            for low, high in zip([0, *cuts], cuts)
        )
        found.append((doc_id, a, b, len(cuts), links, groups))
    docs = Counter(pair for *_, links, _ in found for pair in set(links))
    most = {}
    for (x, _), n in docs.items():
        most[x] = max(n, most.get(x, 0))
    return sorted(
        (
            (i, len(a), len(b), n, len(links), sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for i, a, b, n, links, groups in found
        ),
        key=str,
    )


def odd_strings():
    draw = random.Random(4)
    signs = ["word", "Wörter", " ", "  ", "\n", "\t", "漢字", "😀", "é", "▁", "<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", "\x00", "12345", "'s", "...", " ", "İ", " ", "ﬁ"]
    return ["".join(draw.choice(signs) for _ in range(draw.randrange(1, 14))) for _ in range(400)]


@pytest.mark.parametrize("block_pairs", [A.BLOCK_PAIRS, 50])
def test_alignment_equals_brute_force(spark, files, monkeypatch, block_pairs):
    monkeypatch.setattr(A, "BLOCK_PAIRS", block_pairs)
    monkeypatch.setattr(A, "STEP_CHARS", 3000)
    docs = documents(spark, [t for t in odd_texts() if len(t or "") < 5000] + odd_strings())
    got = A.align_vocabularies(docs, *files)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, files)


def test_blocks_are_stored_in_short_rows(spark, files):
    docs = documents(spark, [prose(n, 300) for n in range(20)]).coalesce(1)
    rows = A._align_blocks(docs, *files).collect()
    texts, pairs = [r for r in rows if r.pair is None], [r for r in rows if r.pair is not None]
    assert len(texts) == docs.count() and len({r.block for r in rows}) == 1
    assert sum(len(r.places) for r in texts) == sum(r.n_docs for r in pairs)
    assert len(pairs) == len({r.pair for r in pairs})


def test_long_texts_and_empty_table(spark, files):
    text = prose(1, 200_000) + "漢字" * 100_000
    (row,) = A.align_vocabularies(spark.createDataFrame([(1, text)], "doc_id long, text string"), *files).collect()
    assert row.n_links == row.n_a + row.n_b - row.n_groups > 200_000
    assert row.n_best <= row.n_links == row.count_sum
    assert A.align_vocabularies(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
