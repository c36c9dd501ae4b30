from collections import Counter, defaultdict

import pytest
from corpus_rows import documents, folder_with, prose

from gridwatch.llm import mixing, sharding


def waterfill(sizes, weights, most=3):
    """Targets by the rule itself: share by weight, fix those above their most, share the rest again."""
    open_, target, left = dict(weights), {}, sum(sizes.values())
    while open_:
        unit = left / sum(open_.values())
        full = [s for s in open_ if unit * open_[s] > most * sizes[s]]
        if not full:
            return target | {s: unit * w for s, w in open_.items()}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
            del open_[s]
    return target


def test_mix_comes_near_its_targets(spark, tmp_path):
    docs = documents(spark, [None, "", *(prose(i, 40 + 9 * i) for i in range(60)), prose(99, 9000)])
    rows = mixing.mixed_word_counts(spark, folder_with(spark, tmp_path, docs)).collect()
    assert sorted((r.doc_id, r["size"]) for r in rows if r.doc_id is not None) == sorted(
        (r.doc_id, len((r.text or "").encode().split())) for r in docs.collect() if r.doc_id is not None
    )
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").encode().split())
    targets = waterfill(sizes, {"a": 1, "b": 2, None: 3})
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    for source, size in sizes.items():
        assert target[size] == pytest.approx(targets[source])
        assert taken[size] == pytest.approx(targets[source], rel=0.02, abs=3)


def test_mixed_documents_hold_the_words_taken(spark, tmp_path):
    docs = documents(spark, [prose(i, 30 + i) for i in range(40)])
    docs = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    folder = folder_with(spark, tmp_path, docs)
    mixed = mixing.mix_documents(spark, docs, folder)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert sum(len(r.text.split()) for r in rows) == sum(r.taken for r in mixing.mixed_word_counts(spark, folder).collect())
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text) for r in rows)
    assert sum(texts[r.doc_id] != r.text for r in rows) <= 3  # at most one document of each source is cut
    assert mixing.mix_documents(spark, docs.limit(0), folder).count() == 0


def test_every_shard_matches_the_mixture(spark):
    docs = documents(spark, [prose(i, 5) for i in range(200)]).select("doc_id", "source", "shard", "label")
    rows = sharding.interleave(docs, 7).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert len(rows) == 203 and sorted(shards) == list(range(7))
    assert {len(s) for s in shards.values()} == {29}
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(29))
    for source in ("a", "b", None):
        counts = [sum(r.source == source for r in own) for own in shards.values()]
        assert max(counts) - min(counts) <= 3
    assert sorted(map(str, rows)) == sorted(map(str, sharding.interleave(docs, 7).collect()))
    assert sharding.interleave(docs.limit(0), 7).count() == 0


def test_sharded_files_hold_all_documents(spark, tmp_path):
    docs = documents(spark, [None, *(prose(i, 5) for i in range(30))])  # with null ids and a repeated row
    sharding.write_shards(docs, f"{tmp_path}/shards", 4)
    written = spark.read.parquet(f"{tmp_path}/shards")
    kept = [name for name in docs.columns if name != "shard"]
    assert sorted(map(str, written.select(kept).collect())) == sorted(map(str, docs.select(kept).collect()))
    placed = sharding.shard_documents(spark, folder_with(spark, tmp_path, docs), 4)
    places = [sorted(map(str, rows.select("doc_id", "shard", "slot").collect())) for rows in (written, placed)]
    assert places[0] == places[1] and written.select("shard").distinct().count() == 4
