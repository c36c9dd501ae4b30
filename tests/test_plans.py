"""Plan checks: no row-at-a-time Python, no single-partition or whole-grid shuffles, and results independent of partitioning."""

import re

import pytest
from conftest import data_dir
from helpers import physical
from oracle import spark_rows

from gridwatch.plans import reports

QUERIES = ["decide_changes", "render_outbox", "replay_history", "poll_metrics", "purge_log", "chat_daily_activity",
           "late_polls", "state_size_history", "recent_messages"]


@pytest.mark.parametrize("name", QUERIES)
def test_no_row_python_and_no_global_shuffle(spark, name):
    if name == "render_outbox":  # the report reads back the table that it wrote
        job = reports.first_poll_job(spark, data_dir("sf0.001"))
        plan = physical(job.outbox(job.first_run))
    else:
        plan = physical(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["decide_changes", "render_outbox", "snapshot_fingerprint", "purge_before_day"])
def test_partition_count_changes_no_result(spark, name):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(getattr(reports, name)(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark_rows(getattr(reports, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


@pytest.mark.parametrize("name", ["actionable_rows", "grid_to_records", "clean_table", "drop_blank_rows", "scan_sheets"])
def test_the_grid_is_not_shuffled(spark, name):
    plan = physical(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert "Exchange hashpartitioning" not in plan
