"""The snapshot archive against the grid that went into it, and against runs found in plain Python."""

import random
from itertools import groupby

import helpers as H
import pytest
from conftest import data_dir

from gridwatch.operators.archive import SnapshotArchive
from gridwatch.plans import reports
from gridwatch.sources.tables import SCHEMAS, Inputs


def plain_runs(polls, cells):
    """Runs by comparing each poll of a feed with the one before; ``cells`` maps (poll, tab, row) to its cells."""
    feeds = {}
    for p in sorted({(p.polled_at, p.poll_id, p.feed_id) for p in polls}):
        feeds.setdefault(p[2], []).append(p[1])
    place = {poll: (feed, n) for feed, ids in feeds.items() for n, poll in enumerate(ids)}
    rows = {}
    for (poll, tab, number), row in cells.items():
        if poll in place:
            feed, n = place[poll]
            rows.setdefault((feed, tab, number), []).append((n, row))
    out = set()
    for (feed, tab, number), found in rows.items():
        found.sort()
        for (_, row), run in groupby(enumerate(found), lambda x: (x[1][0] - x[0], x[1][1])):
            ns = [n for _, (n, _) in run]
            out.add((feed, tab, number, feeds[feed][ns[0]], feeds[feed][ns[-1]], len(ns), row))
    return out


def found_runs(df):
    rows = [(*tuple(r)[:6], tuple(r.cells)) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def grid(df):
    return sorted((r.poll_id, r.sheet_id, r.row_number, repr(r.cells)) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_the_archive_gives_back_every_complete_poll(spark, scale):
    folder, work = data_dir(scale), reports.new_work_folder(spark, "test-archive")
    runs, inputs = reports.compact_snapshots(spark, folder, work), Inputs(spark, folder)
    cells = {(r.poll_id, r.sheet_id, r.row_number): tuple(r.cells) for r in inputs.cells.collect()}
    polls = inputs.polls.collect()
    assert found_runs(runs) == plain_runs(polls, cells)
    complete = {p.poll_id for p in polls}
    want = sorted((*key, repr(list(row))) for key, row in cells.items() if key[0] in complete)
    archive = SnapshotArchive(spark, work)
    assert grid(archive.grid(inputs.polls)) == want
    one = want[0][0]
    assert grid(archive.grid(spark.createDataFrame([(one,)], "poll_id bigint"))) == [r for r in want if r[0] == one]


def test_polls_may_be_added_in_any_order(spark, tmp_path):
    """Seven polls in three additions.  Some rows never change, some do, some are missing, and poll 5 is empty."""
    choose = random.Random(3)
    cells = {
        (p, tab, n): choose.choice([("a",), ("a", None), ("a", ""), ("b",)]) if n > 1 else ("header",)
        for p in range(1, 8) for tab in (0, 1) for n in range(1, 9) if p != 5 and (n == 1 or choose.random() < 0.8)
    }
    rows = [(p, 1, tab, n, list(row)) for (p, tab, n), row in cells.items()]
    inputs = Inputs(spark, str(tmp_path)).with_table("sheet_cells", spark.createDataFrame(rows * 2, SCHEMAS["sheet_cells"]))
    inputs = inputs.with_table("sheet_tabs", spark.createDataFrame([], SCHEMAS["sheet_tabs"]))
    archive, arrived = SnapshotArchive(spark, f"{tmp_path}/archive"), []
    for ids in ([2, 3, 6], [4, 7, 2], [], [1, 5]):
        arrived += ids
        archive.add(inputs.with_table("sheet_polls", H.polls(spark, ids + ids[:1])))
        assert found_runs(archive.runs) == plain_runs(H.polls(spark, arrived).collect(), cells)
    assert archive.store.latest() == 3
