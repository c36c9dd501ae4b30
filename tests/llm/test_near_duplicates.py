import random

import numpy as np
import xxhash
from corpus_rows import documents, folder_with, prose

from gridwatch.llm import near_duplicates as N
from gridwatch.llm.components import connected_components


def simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_segments_two_bits_apart_share_a_codeword_number():
    draw = np.random.default_rng(0)
    numbers = N.golay_numbers()
    one = draw.integers(0, 1 << 23, 3000)
    other = one ^ (1 << draw.integers(0, 23, 3000)) ^ (1 << draw.integers(0, 23, 3000))
    for a, b in zip(numbers(one).tolist(), numbers(other).tolist(), strict=True):
        assert (set(a) & set(b)) - {-1}


def test_groups_equal_brute_force(spark, tmp_path):
    long_text = prose(7, 3000)
    docs = documents(spark, [None, "", "a b", "A B", long_text, long_text + " x", "y " + long_text, prose(8), prose(9)])
    folder = folder_with(spark, tmp_path, docs)
    rows = [(r.doc_id, simhash(r.text)) for r in docs.collect()]
    prints = {p for _, p in rows}
    root = components(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2])
    ids = lambda p: [i for i, q in rows if i is not None and root[q] == root[p]]
    want = sorted(((i, f"{p:016x}", min(ids(p))) for i, p in rows), key=str)
    assert sorted((tuple(r) for r in N.near_duplicates(spark, folder).collect()), key=str) == want


def test_near_fingerprints_are_linked_in_small_and_large_groups(spark, monkeypatch):
    draw = random.Random(3)
    centre = draw.getrandbits(64)
    prints = {centre} | {centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(300)}
    prints |= {draw.getrandbits(64) for _ in range(300)}
    values = np.array(sorted(prints), np.uint64)
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    for pairwise in (10_000, 10):
        monkeypatch.setattr(N, "PAIRWISE", pairwise)
        found = {tuple(sorted(p)) for a, b in N._links_in_group(values) for p in zip(a.tolist(), b.tolist(), strict=True)}
        assert found == want
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in prints], "simhash bigint")
    got = {r.node: r.component for r in N.group_fingerprints(frame).collect()}
    root = components(sorted(map(signed, prints)), [(signed(a), signed(b)) for a, b in want])
    assert {n: got.get(n, n) for n in root} == root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}


def test_one_row_of_each_group_stays(spark, tmp_path):
    docs = documents(spark)
    kept = N.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    prints = sorted(simhash(r.text) for r in kept.collect())
    assert len(prints) == len(set(prints))
    assert N.keep_one_of_each_group(spark, docs.limit(0), str(tmp_path)).count() == 0
