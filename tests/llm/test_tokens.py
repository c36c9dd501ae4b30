import random
import zlib
from collections import defaultdict

import numpy as np
from corpus_rows import documents, folder_with, odd_texts
from tokenizers import Tokenizer

from gridwatch.llm import packing, token_store
from gridwatch.llm.tokens import PieceEncoder, tokenizer_json


def plain(name):
    tokenizer = Tokenizer.from_str(tokenizer_json(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def raw(ids):
    return np.array(ids, "<u4").tobytes()


def test_pieces_give_the_ids_of_the_whole_text():
    draw = random.Random(1)
    texts = [t or "" for t in odd_texts()]
    texts += ["".join(draw.choice(" \n\t.,ab1'sé_# ́") for _ in range(draw.randrange(40))) for _ in range(3000)]
    signs = ["<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "<|", " ", "\n", "end", " start", "."]
    texts += ["end <|endoftext|> start", *("".join(draw.choices(signs, k=draw.randrange(8))) for _ in range(1000))]
    for name in (token_store.VOCABULARY, packing.VOCABULARY):
        encoder, whole = PieceEncoder(tokenizer_json(name)), plain(name)
        assert [t for t in texts if encoder.encode(t) != raw(whole(t))] == []


def test_levels_round_trip_and_give_any_token():
    ids = np.random.default_rng(0).choice([0, 3, 255, 256, 50256, 70000, 1 << 24], 3000)
    levels = token_store.encode_levels(ids)
    assert (token_store.decode_levels(levels) == ids).all()
    assert [token_store.token_at(levels, at) for at in range(3000)] == ids.tolist()


def test_store_gives_back_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT_TOKENS", 500)
    docs = documents(spark)
    got = token_store.stored_tokens(spark, folder_with(spark, tmp_path, docs)).collect()
    encode, start, want = plain(token_store.VOCABULARY), 0, []
    rows = docs.collect()
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, (r.text or "").encode())):
        ids = [*encode(r.text), 2]
        want.append((r.doc_id, start, len(ids), zlib.crc32(raw(ids))))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    assert token_store.read_documents(token_store.write_token_store(docs.limit(0), tokenizer_json(token_store.VOCABULARY))).count() == 0


def test_best_fit_equals_a_search_through_all_sequences():
    lengths = np.random.default_rng(2).integers(1, 101, 400)
    room, want = [], []
    for at in np.argsort(-lengths, kind="stable"):
        fitting = [r for r in room if r >= lengths[at]]
        if fitting:
            room[room.index(min(fitting))] -= lengths[at]
        else:
            room.append(100 - lengths[at])
    sequence, offset = packing.best_fit(lengths, 100)
    want = sorted(100 - r for r in room)
    assert sorted(np.bincount(sequence, weights=lengths).tolist()) == want
    assert len(packing.best_fit([], 100)[0]) == 0


def test_packed_pieces_hold_all_tokens(spark, tmp_path):
    docs = documents(spark)
    rows = packing.packed_pieces(spark, folder_with(spark, tmp_path, docs)).collect()
    encode, want = plain(packing.VOCABULARY), []
    for r in docs.collect():
        ids = [*encode(r.text), 1]
        want += [(r.doc_id, at // 4096, at, zlib.crc32(raw(ids[at : at + 4096]))) for at in range(0, len(ids), 4096)]
    assert sorted(((r.doc_id, r.piece, r.start, r.ids_crc32) for r in rows), key=str) == sorted(want, key=str)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert packing.pack_documents(spark, docs.limit(0), "").count() == 0


def test_packed_sequences_can_be_read_back(spark):
    docs = documents(spark)
    encode, want, got = plain(packing.VOCABULARY), [], defaultdict(bytes)
    rows = packing.pack_documents(spark, docs, "").collect()
    for r in docs.collect():
        ids = raw([*encode(r.text), 1])
        want += [(r.doc_id, at // 4, ids[at : at + 4 * 4096]) for at in range(0, len(ids), 4 * 4096)]
    assert sorted(((r.doc_id, r.start, bytes(r.ids)) for r in rows), key=str) == sorted(want, key=str)
    for r in sorted(rows, key=lambda r: r.offset):
        assert len(got[r.sequence_id]) == 4 * r.offset and len(r.ids) == 4 * r.length
        got[r.sequence_id] += r.ids
    assert all(0 < len(ids) <= 4 * 4096 for ids in got.values())
