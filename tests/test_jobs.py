"""Jobs that write: state versions, delivery, one whole poll, and the streaming watcher and ingest."""

import os
from pathlib import Path

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from gridwatch.operators import ingest as I
from gridwatch.plans import poll, reports
from gridwatch.plans.reports import job
from gridwatch.sources.tables import Inputs
from gridwatch.streaming import watch as W


def keyed(df, key, value_cols):
    return {tuple(r[k] for k in key): tuple(r[v] for v in value_cols) for r in df.collect()}


def test_replace_state_reads_back_the_next_state(spark):
    folder = data_dir("sf0.001")
    written = reports.replace_state(spark, folder)
    expected = reports.next_state(spark, folder)
    cols = ["sheet_name", "row_number", "command", "sheet_order"]
    assert keyed(written, ["feed_id", "row_key"], cols) == keyed(expected, ["feed_id", "row_key"], cols)
    assert written.count() == expected.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_watcher_agrees_with_the_batch_replay(spark, scale):
    folder = data_dir(scale)
    work = poll.new_work_folder(spark, "test-watch")
    W.watch_snapshots(spark, folder, work).awaitTermination()
    streamed = W.snapshot_decisions(spark, work)
    late_feeds = {r.feed_id for r in W.late_arrivals(spark, work).collect()}
    batch = reports.replay_with_failures(spark, folder)
    got = {k: v for k, v in keyed(streamed, ["feed_id", "poll_id", "row_key"], ["action"]).items() if k[0] not in late_feeds}
    want = {k: v for k, v in keyed(batch, ["feed_id", "poll_id", "row_key"], ["action"]).items() if k[0] not in late_feeds}
    assert got == want and got
    # A restart on the same folder finds nothing new and changes nothing.
    W.watch_snapshots(spark, folder, work).awaitTermination()
    assert W.snapshot_decisions(spark, work).count() == streamed.count()


def test_stream_ingest_equals_batch_ingest(spark, tmp_path):
    """Three batches, one per manifest file, and a restart that finds nothing new."""
    folder = data_dir("sf0.001")
    work = poll.new_work_folder(spark, "test-ingest")
    for table in Path(folder).iterdir():
        if table.name != "sheet_polls.parquet":
            (tmp_path / table.name).symlink_to(table)
    spark.read.parquet(f"{folder}/sheet_polls.parquet").repartition(3).write.parquet(f"{tmp_path}/sheet_polls.parquet")
    for _ in range(2):
        W.ingest_stream(spark, str(tmp_path), work, max_files=1).awaitTermination()
    progress = W._Progress(spark, work)
    assert progress.batches().count() == 3
    quarantine = progress.store.read("quarantine", "feed_id bigint, poll_id bigint, reason string")
    want = I.ingest_polls(Inputs(spark, folder)).quarantine.select("feed_id", "poll_id", "reason")
    assert sorted(quarantine.collect()) == sorted(want.collect())

    def rows(df):
        return sorted(
            (r.feed_id, r.poll_id, r.row_key, tuple(sorted(r["values"].items())))
            for r in df.select("feed_id", "poll_id", "row_key", "values").collect()
        )

    assert rows(W.ingested_records(spark, work)) == rows(reports.ingest_polls(spark, folder))


def test_sinks_write_what_the_reports_return(spark):
    from gridwatch.operators import render as R

    folder = data_dir("odd")
    work = poll.new_work_folder(spark, "test-sinks")
    inputs = Inputs(spark, folder)
    result = I.ingest_polls(inputs)
    I.write_records(result, f"{work}/records", f"{work}/quarantine")
    assert spark.read.parquet(f"{work}/records").count() == result.records.count()
    assert spark.read.parquet(f"{work}/quarantine").count() == result.quarantine.count()

    check = I.poll_manifest_check(inputs.polls, inputs.tabs, inputs.cells)
    I.write_incomplete_polls(check, f"{work}/incomplete")
    written = spark.read.parquet(f"{work}/incomplete")
    assert written.count() == check.filter(F.col("status") == "incomplete").count()

    flags = R.quarantine_records(result.records, "Бухгалтеру в чат")
    R.write_quarantine(flags, f"{work}/rejected")
    assert spark.read.parquet(f"{work}/rejected").count() == flags.filter(F.col("error").isNotNull()).count()


def test_written_records_have_the_polls_of_each_row_side_by_side(spark):
    schema = (
        "feed_id bigint, poll_id bigint, sheet_id bigint, sheet_name string, sheet_order bigint, row_number bigint, "
        "row_key string, values map<string,string>"
    )
    rows = [(1, p, 0, "Март", 0, n, f"Март:{n}", {"Счет": str(n)}) for p in (1, 2, 3) for n in (2, 3, 4)]
    quarantine = spark.createDataFrame([], "feed_id bigint, poll_id bigint, reason string")
    work = poll.new_work_folder(spark, "test-order")
    I.write_records(I.IngestResult(spark.createDataFrame(rows, schema).coalesce(1), quarantine), f"{work}/records", f"{work}/quarantine")
    written = [(r.row_number, r.poll_id) for r in spark.read.parquet(f"{work}/records").collect()]
    assert written == [(n, p) for n in (2, 3, 4) for p in (1, 2, 3)]


def test_reports_write_their_tables(spark):
    folder, work = data_dir("odd"), poll.new_work_folder(spark, "test-outputs")

    def written(name):
        return spark.read.parquet(f"{work}/{name}")

    records = reports.ingest_polls(spark, folder, f"{work}/ingest")
    assert written("ingest/records").count() == records.count() == I.ingest_polls(Inputs(spark, folder)).records.count() > 0
    assert written("ingest/quarantine").columns == ["feed_id", "poll_id", "reason"]
    check = reports.poll_manifest_check(spark, folder, f"{work}/incomplete")
    assert written("incomplete").count() == check.filter("status = 'incomplete'").count()
    flags = reports.quarantine_records(spark, folder, f"{work}/rejected")
    assert written("rejected").count() == flags.filter("error is not null").count()
    for _ in range(2):  # the second run adds nothing
        notices = reports.render_outbox(spark, folder, f"{work}/outbox")
    assert written("outbox").count() == notices.select("notice_id").distinct().count() > 0


def test_purges_of_chosen_days_write_the_log_without_them(spark):
    folder, work = data_dir("sf0.001"), poll.new_work_folder(spark, "test-purges")
    messages = Inputs(spark, folder).messages
    early = reports.purge_before_day(spark, folder, f"{work}/early", cutoff="2026-03-20")
    day = reports.purge_log(spark, folder, dry_run=False, output=f"{work}/day", n=None, day="2026-03-17")
    assert early.filter("day >= '2026-03-20'").count() == 0
    for plan, name in ((early, "early"), (day, "day")):
        planned = {(r.chat_id, r.mid) for r in plan.collect()}
        want = [r.seq for r in messages.collect() if r.body is None or (r.chat_id, r.body.mid) not in planned]
        assert planned and sorted(r.seq for r in spark.read.parquet(f"{work}/{name}").collect()) == sorted(want)


def test_first_poll_reports_read_no_other_polls_rows(spark):
    job = reports.first_poll_job(spark, data_dir("sf0.001"))
    first = {r.poll_id for r in job.first_run.steps.select("poll_id").collect()}
    assert {r.poll_id for r in job.signed.select("poll_id").distinct().collect()} <= first
