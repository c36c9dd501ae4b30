"""Batch reports over one folder of watch tables.

Each function takes ``(spark, folder)`` and returns a DataFrame with flat,
named columns; none of them collects rows.  Defaults follow the accounting
preset (``functions.presets``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.presets import BACKTEST_POLICIES, HARMONIZED_FIELDS, PLANNED_CONFIG, ChangePolicy, WatchConfig
from ..functions.text import WS, clean
from ..operators import archive as A
from ..operators import changes as C
from ..operators import deletion as X
from ..operators import ingest as I
from ..operators import monitor as M
from ..operators import reconcile as B
from ..operators import render as R
from ..operators import retention as T
from ..session import configure, materialize
from ..sources.tables import Inputs
from .poll import new_work_folder
from .service import OUTBOX_SCHEMA, append_new
from .watch import WatchJob, canonical_of_key, runs_of


def job(spark: SparkSession, folder: str, config: WatchConfig | None = None) -> WatchJob:
    configure(spark)
    return WatchJob(Inputs(spark, folder), config or WatchConfig())


def first_poll_job(spark: SparkSession, folder: str, config: WatchConfig | None = None) -> WatchJob:
    """The job over each feed's first complete poll; no other poll's grid is read."""
    return job(spark, folder, config).for_first_polls()


def latest_poll_job(spark: SparkSession, folder: str) -> WatchJob:
    """The job over each feed's latest complete poll; no other poll's grid is read."""
    j = job(spark, folder)
    return j.for_polls(I.latest_polls(j.inputs.polls))


# ---------------------------------------------------------------- ingest


def poll_manifest_check(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The status of every poll; incomplete ones are written to the quarantine table ``output``, a new folder."""
    inp = job(spark, folder).inputs
    check = materialize(I.poll_manifest_check(inp.polls, inp.tabs, inp.cells), "manifest-check")
    I.write_incomplete_polls(check, output or new_work_folder(spark, "incomplete-polls"))
    return check


def select_named_sheet(spark: SparkSession, folder: str) -> DataFrame:
    inp = job(spark, folder).inputs
    return I.select_named_sheet(inp.polls, inp.tabs, inp.bindings)


def select_month_sheets(spark: SparkSession, folder: str) -> DataFrame:
    inp = job(spark, folder).inputs
    return I.select_month_sheets(inp.polls, inp.tabs, inp.bindings, inp.months)


def scan_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return I.scan_sheets(job(spark, folder).inputs)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    return I.clean_table(job(spark, folder).inputs.cells)


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    return I.drop_blank_rows(job(spark, folder).inputs.cells)


def grid_to_records(spark: SparkSession, folder: str) -> DataFrame:
    return I.grid_to_records(job(spark, folder).inputs.cells)


def duplicate_headers(spark: SparkSession, folder: str) -> DataFrame:
    return I.duplicate_headers(job(spark, folder).inputs.cells)


def grid_quality(spark: SparkSession, folder: str) -> DataFrame:
    return I.grid_quality(job(spark, folder).inputs.cells)


def assign_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    inp = job(spark, folder).inputs
    return I.assign_row_keys(inp.tabs, inp.months)


def ingest_polls(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The records of every complete poll, from the table that this writes.

    ``output``, a new folder, gets the tables ``records``, partitioned by feed, and ``quarantine``.
    """
    result = job(spark, folder).ingest
    output = output or new_work_folder(spark, "ingested")
    I.write_records(result, f"{output}/records", f"{output}/quarantine")
    return spark.read.schema(result.records.schema).parquet(f"{output}/records").select(result.records.columns)


def actionable_rows(spark: SparkSession, folder: str) -> DataFrame:
    return job(spark, folder).actionable


def sign_rows(spark: SparkSession, folder: str) -> DataFrame:
    return job(spark, folder).signed.select("feed_id", "poll_id", "row_key", "command", "signature")


def harmonize_columns(spark: SparkSession, folder: str) -> DataFrame:
    return R.harmonize_columns(job(spark, folder).records)


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Header-set changes of each tab between consecutive complete polls holding it."""
    inp = job(spark, folder).inputs
    seq = I.poll_sequence(inp.polls).select("poll_id", "polled_at")
    headers = (
        I.distinct_grid(inp.cells.filter(F.col("row_number") == 1))
        .join(seq, "poll_id")
        .select(
            "feed_id",
            "sheet_id",
            "poll_id",
            "polled_at",
            F.array_distinct(F.filter(F.transform("cells", lambda c: clean(c)), lambda h: h != "")).alias("h"),
        )
    )
    w = Window.partitionBy("feed_id", "sheet_id").orderBy("polled_at", "poll_id")
    pairs = (
        headers.withColumn("previous_poll_id", F.lag("poll_id").over(w))
        .withColumn("ph", F.lag("h").over(w))
        .filter(F.col("previous_poll_id").isNotNull())
    )
    return (
        pairs.withColumn("added", F.array_sort(F.array_except("h", "ph")))
        .withColumn("removed", F.array_sort(F.array_except("ph", "h")))
        .filter((F.size("added") > 0) | (F.size("removed") > 0))
        .select("feed_id", "sheet_id", "poll_id", "previous_poll_id", "added", "removed")
    )


# ---------------------------------------------------------------- commands


def resolve_commands(spark: SparkSession, folder: str) -> DataFrame:
    j = job(spark, folder)
    return R.resolve_commands(j.actionable, j.inputs.vocab)


def unknown_commands(spark: SparkSession, folder: str) -> DataFrame:
    j = job(spark, folder)
    per_cmd = j.actionable.groupBy("command").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("feed_id").alias("feeds")
    )
    resolved = R.resolve_commands(per_cmd, j.inputs.vocab)
    return (
        per_cmd.join(resolved.filter(F.col("label_id").isNull()).select("command"), "command")
        .select("command", F.col("rows").cast("bigint"), F.col("feeds").cast("bigint"))
    )


def compat_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Commands whose NFKC form differs; NFKC runs once per distinct command."""
    from ..functions.text import nfkc

    per_cmd = job(spark, folder).actionable.groupBy("command").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_cmd.withColumn("signature", nfkc("command"))
        .filter(F.col("signature") != F.col("command"))
        .select("command", "signature", F.col("rows").cast("bigint"))
    )


def route_records(spark: SparkSession, folder: str) -> DataFrame:
    return job(spark, folder).actionable.select(
        "feed_id", "poll_id", "row_key", "command", R.route_template("command").alias("template")
    )


def template_usage(spark: SparkSession, folder: str) -> DataFrame:
    j = latest_poll_job(spark, folder)
    rows = j.actionable.withColumn("template", R.route_template("command"))
    per = rows.groupBy("feed_id", "template").agg(F.count(F.lit(1)).alias("rows"))
    tot = rows.groupBy("feed_id").agg(F.count(F.lit(1)).alias("total"))
    return per.join(tot, "feed_id").select(
        "feed_id", "template", F.col("rows").cast("bigint"), (F.col("rows") / F.col("total")).cast("double").alias("share")
    )


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    j = latest_poll_job(spark, folder)
    values = C.actionable_rows(j.records, j.config.watched_column, keep_values=True)
    rows = values.withColumn("invoice", R.field_value(dict(HARMONIZED_FIELDS)["invoice"]))
    return (
        rows.filter(F.col("invoice") != "")
        .groupBy("feed_id", "invoice")
        .agg(
            F.first("poll_id").alias("poll_id"),
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_list("row_key")).alias("row_keys"),
        )
        .filter(F.col("rows") >= 2)
        .select("feed_id", "invoice", "poll_id", F.col("rows").cast("bigint"), "row_keys")
    )


# ---------------------------------------------------------------- first poll


def diff_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    d = first_poll_job(spark, folder).first_run.decisions
    status = (
        F.when(F.col("prev_command").isNull(), "new")
        .when(F.col("prev_command") == "", "empty")
        .when((F.col("signature") == F.col("prev_command")) | (F.col("signature") == F.col("prev_norm")), "same")
        .otherwise("changed")
    )
    return d.select(
        "feed_id", "poll_id", "row_key", "signature", F.col("prev_command").alias("previous_command"), status.alias("status")
    )


def removed_rows(spark: SparkSession, folder: str) -> DataFrame:
    run = first_poll_job(spark, folder).first_run
    return run.prev.join(run.decisions.select(*C.ROW_KEY), C.ROW_KEY, "left_anti").select(
        "feed_id", "poll_id", "row_key", F.col("prev_command").alias("command")
    )


def catchup_gate(spark: SparkSession, folder: str) -> DataFrame:
    return first_poll_job(spark, folder).first_run.gate.select("feed_id", "poll_id", "anomalies", "gate_on")


def decide_changes(spark: SparkSession, folder: str, config: WatchConfig | None = None) -> DataFrame:
    return first_poll_job(spark, folder, config).first_run.decisions.select(
        "feed_id", "poll_id", "row_key", "signature", F.col("prev_command").alias("previous_command"), "action"
    )


def suppressed_notices(spark: SparkSession, folder: str) -> DataFrame:
    d = first_poll_job(spark, folder).first_run.decisions.filter(F.col("action") == "catchup")
    return d.select(
        "feed_id",
        "poll_id",
        "row_key",
        "command",
        F.col("prev_command").alias("previous_command"),
        R.route_template("command").alias("template"),
    )


def render_notices(spark: SparkSession, folder: str, config: WatchConfig | None = None) -> DataFrame:
    j = first_poll_job(spark, folder, config)
    return j.rendered(j.first_run).select("feed_id", "poll_id", "row_key", "template", "text")


def order_notices(spark: SparkSession, folder: str) -> DataFrame:
    d = first_poll_job(spark, folder).first_run.decisions.filter(F.col("action") == "send")
    return R.delivery_order(d).select("feed_id", "poll_id", "row_key", "seq")


def render_outbox(
    spark: SparkSession, folder: str, output: str | None = None, config: WatchConfig | None = None
) -> DataFrame:
    """The outbox table ``output`` after the notices of each feed's first poll that it lacked were appended."""
    j = first_poll_job(spark, folder, config)
    path = output or new_work_folder(spark, "outbox")
    return append_new(j.outbox(j.first_run), path, "notice_id", OUTBOX_SCHEMA).drop("signature")


def quarantine_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Records with the watched column, good or rejected; rejected ones are written to ``output``, a new folder."""
    j = job(spark, folder)
    flags = materialize(R.quarantine_records(j.records, j.config.watched_column), "record-flags")
    R.write_quarantine(flags, output or new_work_folder(spark, "rejected-records"))
    return flags


def pending_notices(spark: SparkSession, folder: str) -> DataFrame:
    j = first_poll_job(spark, folder)
    return M.pending_notices(j.outbox(j.first_run), j.inputs.send_log)


def delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return M.delivery_outcomes(job(spark, folder).inputs.send_log)


def poll_metrics(spark: SparkSession, folder: str) -> DataFrame:
    j = first_poll_job(spark, folder)
    return j.metrics(j.first_run_delivered).drop("initialized")


def feed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    j = first_poll_job(spark, folder)
    return M.feed_alerts(j.metrics(j.first_run_delivered))


def compact_snapshots(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The snapshot archive in ``work`` after the folder's polls that it lacked were added: each grid row once per run."""
    archive = A.SnapshotArchive(spark, work or new_work_folder(spark, "archive"))
    archive.add(job(spark, folder).inputs)
    return archive.runs


def snapshot_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    j = job(spark, folder)
    return M.snapshot_fingerprint(j.inputs.polls, j.signed)


def snapshot_digest(spark: SparkSession, folder: str) -> DataFrame:
    j = job(spark, folder)
    return M.snapshot_digest(j.inputs.polls, j.signed)


# ---------------------------------------------------------------- state


def load_state(spark: SparkSession, folder: str) -> DataFrame:
    inp = job(spark, folder).inputs
    flags = inp.bindings.select("feed_id", "initialized")
    return inp.state.join(flags, "feed_id", "left").select(
        "feed_id", "row_key", "sheet_name", "row_number", "command", "sheet_order", "last_seen_at",
        F.coalesce("initialized", F.lit(False)).alias("initialized"),
    )


def migrate_state_keys(spark: SparkSession, folder: str) -> DataFrame:
    inp = job(spark, folder).inputs
    return C.migrate_state_keys(inp.state, inp.bindings, inp.months)


def migration_collisions(spark: SparkSession, folder: str) -> DataFrame:
    inp = job(spark, folder).inputs
    return C.migration_collisions(inp.state, inp.bindings, inp.months)


def rebind_sources(spark: SparkSession, folder: str) -> DataFrame:
    j = job(spark, folder)
    return C.rebind_sources(C.all_sequence(j.inputs.polls), j.meta).select(
        "feed_id", "poll_id", "polled_source", "recorded_before", F.col("source_action").alias("action")
    )


def next_state(spark: SparkSession, folder: str) -> DataFrame:
    j = first_poll_job(spark, folder)
    return j.next_state(j.first_run_delivered)


def next_feed_meta(spark: SparkSession, folder: str) -> DataFrame:
    j = job(spark, folder)
    return j.next_feed_meta_of(C.plan_steps(C.all_sequence(j.inputs.polls), j.meta))


def state_as_of(spark: SparkSession, folder: str, at: str = "2026-03-01 00:00:00") -> DataFrame:
    j = job(spark, folder)
    polls = I.complete_polls(j.inputs.polls).filter(F.col("polled_at") <= F.lit(at).cast("timestamp"))
    last = polls.groupBy("feed_id").agg(F.max(F.struct("polled_at", "poll_id")).alias("p")).select(
        "feed_id", F.col("p.poll_id").alias("poll_id"), F.col("p.polled_at").alias("polled_at")
    )
    rows = j.signed.join(last, ["feed_id", "poll_id"]).select(
        "feed_id", "row_key", F.col("signature").alias("command"), "poll_id", "polled_at"
    )
    kept = j.inputs.state.join(last.select("feed_id"), "feed_id", "left_anti").select(
        "feed_id", "row_key", "command", F.lit(None).cast("bigint").alias("poll_id"),
        F.lit(None).cast("timestamp").alias("polled_at"),
    )
    return rows.unionByName(kept)


def state_size_history(spark: SparkSession, folder: str) -> DataFrame:
    j = job(spark, folder)
    seq = j.sequence.select("feed_id", "poll_id", "polled_at", "poll_rank", "next_poll_id")
    # The signed rows are written once per job, so both uses below read them instead of running ingest twice.
    after = j.signed.select("feed_id", "poll_id", "row_key").distinct()
    first = seq.filter(F.col("poll_rank") == 1).select("feed_id", "poll_id")
    before = j.inputs.state.select("feed_id", "row_key").distinct().join(first, "feed_id").unionByName(
        after.join(seq.select("feed_id", "poll_id", "next_poll_id"), ["feed_id", "poll_id"])
        .filter(F.col("next_poll_id").isNotNull())
        .select("feed_id", F.col("next_poll_id").alias("poll_id"), "row_key")
    )
    both = after.withColumn("a", F.lit(True)).join(
        before.withColumn("b", F.lit(True)), ["feed_id", "poll_id", "row_key"], "full"
    )
    counts = both.groupBy("feed_id", "poll_id").agg(
        F.count_if(F.col("b").isNotNull()).alias("keys_before"),
        F.count_if(F.col("a").isNotNull()).alias("keys_after"),
        F.count_if(F.col("a").isNotNull() & F.col("b").isNull()).alias("added"),
        F.count_if(F.col("b").isNotNull() & F.col("a").isNull()).alias("removed"),
    )
    out = seq.join(counts, ["feed_id", "poll_id"], "left")
    return out.select(
        "feed_id", "poll_id", "polled_at",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("keys_before", "keys_after", "added", "removed")],
    )


# ---------------------------------------------------------------- history


def replay_history(spark: SparkSession, folder: str, config: WatchConfig | None = None) -> DataFrame:
    return job(spark, folder, config).history.decisions.select("feed_id", "poll_id", "row_key", "signature", "action")


def delivered_action() -> F.Column:
    return (
        F.when((F.col("action") == "send") & F.col("failed"), "send_failed")
        .when(F.col("action") == "send", "sent")
        .otherwise(F.col("action"))
    )


def replay_with_failures(spark: SparkSession, folder: str, config: WatchConfig | None = None) -> DataFrame:
    d = job(spark, folder, config).history_delivered.decisions
    return d.select("feed_id", "poll_id", "row_key", "signature", delivered_action().alias("action"))


def row_change_history(spark: SparkSession, folder: str) -> DataFrame:
    j = job(spark, folder)
    rows = j.signed.join(j.sequence.select("feed_id", "poll_id", "poll_rank", "polled_at"), ["feed_id", "poll_id"])
    return runs_of(rows, j.sequence)


def shifted_rows(spark: SparkSession, folder: str) -> DataFrame:
    j = job(spark, folder)
    d = j.history.decisions.filter((F.col("action") == "send") & (F.col("poll_rank") > 1))
    seq = j.sequence.select("feed_id", "poll_id", "next_poll_id")
    prev = (
        j.signed.join(seq, ["feed_id", "poll_id"])
        .filter(F.col("next_poll_id").isNotNull())
        .select(
            "feed_id",
            F.col("next_poll_id").alias("poll_id"),
            canonical_of_key().alias("title"),
            (F.col("row_number") + 1).alias("row_number"),
            F.col("signature").alias("above_signature"),
            F.col("row_key").alias("from_row_key"),
        )
    )
    return (
        d.withColumn("title", canonical_of_key())
        .join(prev, ["feed_id", "poll_id", "title", "row_number"])
        .filter(F.col("signature") == F.col("above_signature"))
        .select("feed_id", "poll_id", "row_key", "from_row_key")
    )


def manager_workload(spark: SparkSession, folder: str) -> DataFrame:
    j = job(spark, folder)
    sends = j.history.decisions.filter(F.col("action") == "send")
    rows = j.with_few_values(sends).withColumn("manager", R.field_value(("Менеджер",)))
    return (
        rows.withColumn("month", F.trunc(F.to_date("polled_at"), "month"))
        .groupBy("feed_id", "manager", "month")
        .agg(F.count(F.lit(1)).alias("notices"), F.countDistinct("row_key").alias("rows_keys"))
        .select("feed_id", "manager", "month", F.col("notices").cast("bigint"), F.col("rows_keys").cast("bigint"))
    )


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    d = job(spark, folder).history_delivered.decisions.withColumn("act", delivered_action())
    sends = d.filter(F.col("act").isin("sent", "send_failed"))
    w = Window.partitionBy("feed_id", "row_key").orderBy("poll_rank")
    return (
        sends.withColumn("retried_poll_id", F.lead("poll_id").over(w))
        .withColumn("next_act", F.lead("act").over(w))
        .filter(F.col("act") == "send_failed")
        .select(
            "feed_id",
            "poll_id",
            "row_key",
            "retried_poll_id",
            F.coalesce(F.col("next_act") == "sent", F.lit(False)).alias("recovered"),
        )
    )


def notice_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from the poll that first decided a notice to its first successful delivery."""
    j = job(spark, folder)
    d = j.history_delivered.decisions.withColumn("act", delivered_action())
    return M.notice_latency(d, j.inputs.send_log)


def command_churn(spark: SparkSession, folder: str, min_changes: int = 3) -> DataFrame:
    """Rows whose watched command changed at least ``min_changes`` times within one local day."""
    j = job(spark, folder)
    return M.command_churn(j.signed, j.sequence, min_changes)


def sent_notices(j: WatchJob) -> DataFrame:
    """Every notice delivered in the whole history, with its template, text and record values."""
    sent = j.history_delivered.decisions.filter((F.col("action") == "send") & ~F.col("failed"))
    return R.render_rows(j.with_few_values(sent), j.config.brand)


def field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sent notices that lack each printed field, per feed and template."""
    return R.field_completeness(sent_notices(job(spark, folder)))


def repeated_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that a chat was sent at least twice, with the number of rows they came from."""
    j = job(spark, folder)
    return (
        sent_notices(j)
        .join(j.inputs.bindings.select("feed_id", "chat_id"), "feed_id")
        .groupBy("chat_id", "text")
        .agg(
            F.count(F.lit(1)).alias("notices"),
            F.countDistinct("feed_id", "row_key").alias("source_rows"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
        .filter(F.col("notices") >= 2)
    )


def outdated_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each feed's latest poll whose notice would now read differently from the last one sent.

    Notices from before the feed's last change of workbook don't count.
    """
    j = job(spark, folder)
    run = j.history_delivered
    swapped = run.steps.filter("rebind").groupBy("feed_id").agg(F.max("poll_rank").alias("_swap"))
    last = (
        run.decisions.filter((F.col("action") == "send") & ~F.col("failed"))
        .join(swapped, "feed_id", "left")
        .filter(F.col("_swap").isNull() | (F.col("poll_rank") >= F.col("_swap")))
        .groupBy("feed_id", "row_key")
        .agg(F.max(F.struct("poll_rank", "poll_id", "command")).alias("_last"))
        .select("feed_id", "row_key", "_last.poll_id", "_last.command")
    )
    now = run.decisions.filter(F.col("next_poll_id").isNull()).select("feed_id", "poll_id", "row_key", "command")

    def texts(rows: DataFrame, poll: str, text: str) -> DataFrame:
        rendered = R.render_rows(j.with_few_values(rows), j.config.brand)
        return rendered.select("feed_id", "row_key", F.col("poll_id").alias(poll), F.col("text").alias(text))

    both = texts(now, "poll_id", "current_text").join(texts(last, "sent_poll_id", "sent_text"), ["feed_id", "row_key"])
    return both.filter(F.col("sent_text") != F.col("current_text")).select(
        "feed_id", "row_key", "poll_id", "sent_poll_id", "sent_text", "current_text"
    )


def missed_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Commands of each feed's latest poll that were never announced, with the notice they would have had.

    A command stands since the first of the consecutive polls in which its row had it, within one workbook.  It was missed
    if a first load, a catch-up or a failed send passed over it in that time (``reason`` is the last of these) and no send
    succeeded.
    """
    j = job(spark, folder)
    run = j.history_delivered
    swapped = run.steps.filter("rebind").groupBy("feed_id").agg(F.max("poll_rank").alias("_swap"))
    in_order = Window.partitionBy("feed_id", "row_key").orderBy("poll_rank")
    goes_on = (
        (F.lag("poll_rank").over(in_order) == F.col("poll_rank") - 1)
        & (F.lag("signature").over(in_order) == F.col("signature"))
        & ~F.col("poll_rank").eqNullSafe(F.col("_swap"))
    )
    rows = run.decisions.join(swapped, "feed_id", "left").withColumn("_action", delivered_action())
    rows = rows.withColumn("_new", ~F.coalesce(goes_on, F.lit(False)))
    passed_over = F.when(F.col("_action").isin("bootstrap", "catchup", "send_failed"), F.struct("poll_rank", "_action"))
    standing = (
        rows.withColumn("_start", F.last(F.when(F.col("_new"), F.col("poll_rank")), ignorenulls=True).over(in_order))
        .groupBy("feed_id", "row_key", "_start")
        .agg(
            F.max(F.when(F.col("next_poll_id").isNull(), F.struct("poll_id", "command"))).alias("_now"),
            F.min("polled_at").alias("since"),
            F.max(F.col("_action") == "sent").alias("_sent"),
            F.max(passed_over).alias("_last"),
        )
        .filter(F.col("_now").isNotNull() & ~F.col("_sent") & F.col("_last").isNotNull())
        .select("feed_id", "row_key", "since", F.col("_last._action").alias("reason"), "_now.poll_id", "_now.command")
    )
    chats = j.inputs.bindings.select("feed_id", "chat_id")
    return R.render_rows(j.with_few_values(standing), j.config.brand).join(chats, "feed_id", "left").select(
        "feed_id", "row_key", "poll_id", "since", "reason", "chat_id", "text"
    )


def policy_backtest(
    spark: SparkSession, folder: str, policies: tuple[tuple[str, ChangePolicy], ...] = BACKTEST_POLICIES
) -> DataFrame:
    """How many notices each change policy would have sent over the whole history, per feed.

    With every delivery successful the state between polls is the same under any policy, so the history is replayed
    once and each row decided under all of them.
    """
    j = job(spark, folder)
    names = F.explode(F.array(*(F.lit(name) for name, _ in policies))).alias("policy")
    feeds = j.inputs.polls.select("feed_id").distinct().select("feed_id", names)
    decided = F.array(*(F.struct(F.lit(n).alias("policy"), C.decided_action(p).alias("act")) for n, p in policies))
    per_poll = (
        j.history.decisions.select("feed_id", "poll_id", F.explode(decided).alias("d"))
        .groupBy("d.policy", "feed_id", "poll_id")
        .agg(*(F.count_if(F.col("d.act") == act).alias(act) for act in ("bootstrap", "unchanged", "catchup", "send")))
    )
    counts = per_poll.groupBy("policy", "feed_id").agg(
        F.sum("bootstrap").alias("bootstrap"), F.sum("unchanged").alias("unchanged"), F.sum("catchup").alias("catchup"),
        F.sum("send").alias("sends"), F.max("send").alias("largest_poll"),
    )
    numbers = ("bootstrap", "unchanged", "catchup", "sends", "largest_poll")
    return feeds.join(counts, ["policy", "feed_id"], "left").select(
        "policy", "feed_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers)
    )


def preview_settings(
    spark: SparkSession, folder: str, current: WatchConfig | None = None, planned: WatchConfig = PLANNED_CONFIG
) -> DataFrame:
    """Every notice of the whole history that ``planned`` would add, drop or word differently from ``current``.

    Both replays start from the same stored rows and take every delivery as successful.  The state between polls is then the
    same under any policy, so settings that watch the same column share one replay, and each row is decided under both.  A
    text is null where its settings send no notice.
    """
    j = job(spark, folder, current)
    if planned.watched_column == j.config.watched_column:
        both = _texts_of_one_replay(j, planned)
    else:
        current_texts, planned_texts = (
            run_job.rendered_history().select(*C.ROW_KEY, F.col("text").alias(name))
            for run_job, name in ((j, "current_text"), (j.with_config(planned), "planned_text"))
        )
        both = current_texts.join(planned_texts, C.ROW_KEY, "full")
    return both.filter(~F.col("current_text").eqNullSafe(F.col("planned_text")))


def _texts_of_one_replay(j: WatchJob, planned: WatchConfig) -> DataFrame:
    """The notices of rows that the job's settings and ``planned`` may treat differently, under both."""
    decided = j.history.decisions.select(
        *C.ROW_KEY,
        "command",
        (C.decided_action(j.config.policy) == "send").alias("_current"),
        (C.decided_action(planned.policy) == "send").alias("_planned"),
    )
    other_brand = F.lit(planned.brand != j.config.brand)
    rows = j.with_few_values(decided.filter((F.col("_current") != F.col("_planned")) | (F.col("_current") & other_brand)))
    texts = R.render_rows(rows, j.config.brand).withColumn("current_text", F.when(F.col("_current"), F.col("text")))
    texts = R.render_rows(texts, planned.brand).withColumn("planned_text", F.when(F.col("_planned"), F.col("text")))
    return texts.select(*C.ROW_KEY, "current_text", "planned_text")


def unbilled_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts per client and month in each feed's latest poll, and the part without an accounting command."""
    j = latest_poll_job(spark, folder)
    fields = {name: R.field_value(aliases) for name, aliases in HARMONIZED_FIELDS}
    watched = F.coalesce(F.try_element_at("values", F.lit(j.config.watched_column)), F.lit(""))
    bare = F.regexp_replace(F.regexp_replace(fields["total"], WS, ""), r"руб\.$", "")
    readable = bare.rlike(r"^-?[0-9]{1,15}([.,][0-9]{1,2})?$")
    dated = fields["date"].rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$")
    day = F.when(dated, F.try_to_timestamp(fields["date"], F.lit("dd.MM.yyyy")))
    rows = j.records.select(
        "feed_id",
        F.lower(fields["client"]).alias("client"),
        F.trunc(day.cast("date"), "month").alias("month"),
        F.when(readable, F.translate(bare, ",", ".")).cast("decimal(17,2)").alias("value"),
        (watched == "").alias("unbilled"),
        ((fields["total"] != "") & ~readable).alias("unreadable"),
    )

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)")

    return rows.groupBy("feed_id", "client", "month").agg(
        F.count(F.lit(1)).alias("records"),
        total(F.col("value")).alias("amount"),
        F.count_if("unbilled").alias("unbilled_records"),
        total(F.when(F.col("unbilled"), F.col("value"))).alias("unbilled_amount"),
        F.count_if("unreadable").alias("unreadable"),
    )


# ---------------------------------------------------------------- timing


def poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return M.poll_gaps(job(spark, folder).inputs.polls)


def late_polls(spark: SparkSession, folder: str) -> DataFrame:
    return M.late_polls(job(spark, folder).inputs.polls)


def stale_feeds(spark: SparkSession, folder: str) -> DataFrame:
    inp = job(spark, folder).inputs
    return M.stale_feeds(inp.polls, inp.bindings)


def throttle_alerts(spark: SparkSession, folder: str) -> DataFrame:
    polls = I.complete_polls(job(spark, folder).inputs.polls).select("feed_id", "poll_id", "polled_at")
    return M.throttle_alerts(polls)


# ---------------------------------------------------------------- chat log


def recent_messages(spark: SparkSession, folder: str) -> DataFrame:
    return T.recent_messages(job(spark, folder).inputs.messages).select("chat_id", "seq", "ts_ms", "mid", "rank")


def messages_on_day(spark: SparkSession, folder: str) -> DataFrame:
    m = T.messages_on_day(job(spark, folder).inputs.messages)
    return m.select("chat_id", "seq", "ts_ms", F.col("body.mid").alias("mid"))


def detect_notices(spark: SparkSession, folder: str) -> DataFrame:
    return T.detect_notices(job(spark, folder).inputs.messages)


def attribute_messages(spark: SparkSession, folder: str) -> DataFrame:
    return T.attribute_messages(job(spark, folder).inputs.messages)


def distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    return T.distinct_messages(job(spark, folder).inputs.messages)


def purge_log(
    spark: SparkSession, folder: str, dry_run: bool = True, output: str | None = None, **choice
) -> DataFrame:
    """The deletion plan for one local day; without ``dry_run`` the purged log is written.

    ``choice`` holds any of n, day, tz, bot_id and strict, as for ``retention.distinct_messages``.
    The purged log goes to ``output`` (a new folder; by default one inside the
    session's checkpoint folder), never over the input table.
    """
    msgs = job(spark, folder).inputs.messages
    plan = T.distinct_messages(msgs, **choice)
    if not dry_run:
        T.write_purged_log(msgs, plan, output or f"{new_work_folder(spark, 'purge')}/chat_messages")
    return plan


def purge_summary(spark: SparkSession, folder: str, **choice) -> DataFrame:
    """Messages to delete per chat; ``choice`` as for ``purge_log``."""
    msgs = job(spark, folder).inputs.messages
    return T.purge_summary(msgs, T.distinct_messages(msgs, **choice))


def purge_before_day(spark: SparkSession, folder: str, output: str | None = None, **choice) -> DataFrame:
    """The deletion plan for everything before a day; the log without it is written to ``output``, a new folder.

    ``choice`` holds any of cutoff, tz, bot_id and strict, as for ``retention.purge_before_day``.
    """
    msgs = job(spark, folder).inputs.messages
    plan = materialize(T.purge_before_day(msgs, **choice), "purge-plan")
    T.write_purged_log(msgs, plan, output or f"{new_work_folder(spark, 'purge')}/chat_messages")
    return plan


def delete_notices(
    spark: SparkSession, folder: str, work: str | None = None, deleter: X.Deleter | None = None, **choice
) -> DataFrame:
    """Delete our notices of some days from every chat, and return them with the deleter's answers.

    ``choice`` holds any of first_day, last_day, tz, bot_id and strict, as for ``deletion.notices_between``.  ``work`` keeps
    one receipt per message, so a run repeated there after a crash hands over only messages without one.  It also gets a new
    version of both parts of the chat log without the deleted messages, and a summary per chat.
    """
    inp = job(spark, folder).inputs
    return X.delete_notices(inp.messages, inp.table("chat_posts"), work or new_work_folder(spark, "deletion"), deleter, **choice)


def chat_notice_reconciliation(spark: SparkSession, folder: str, window_seconds: int = B.WINDOW_SECONDS) -> DataFrame:
    """Delivered notices matched with our messages in both parts of the chat log."""
    inp = job(spark, folder).inputs
    posted = B.posted_messages(inp.messages.unionByName(inp.table("chat_posts")))
    notices = B.delivered_notices(inp.send_log, inp.bindings)
    return B.reconcile(notices, posted, inp.table("send_receipts"), window_seconds)


def chat_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return T.chat_daily_activity(job(spark, folder).inputs.messages)


def approx_distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    return T.approx_distinct_messages(job(spark, folder).inputs.messages)


# ---------------------------------------------------------------- committing and streaming jobs


def process_poll(spark: SparkSession, folder: str) -> DataFrame:
    from .poll import process_poll as run

    return run(spark, folder)


def resume_polls(spark: SparkSession, folder: str) -> DataFrame:
    from .poll import resume_polls as run

    return run(spark, folder)


def run_watcher(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live service over everything available, unmonitored, and return the notices it handed over."""
    from ..streaming import watch as W
    from .service import PollService

    work = new_work_folder(spark, "service")
    W.run_watcher(spark, folder, work, monitored=False).awaitTermination()
    return PollService(spark, work).notices()


def monitor_watcher(spark: SparkSession, folder: str, interval: float = 600) -> DataFrame:
    """Run the live service over everything available and return each poll's counters, fingerprint and alerts."""
    from ..streaming import watch as W
    from .service import PollService

    work = new_work_folder(spark, "service")
    W.run_watcher(spark, folder, work, hint_interval=interval).awaitTermination()
    return PollService(spark, work).reports()


def replace_state(spark: SparkSession, folder: str) -> DataFrame:
    from .poll import replace_state as run

    return run(spark, folder)


def deliver_outbox(spark: SparkSession, folder: str) -> DataFrame:
    from .poll import deliver_outbox as run

    return run(spark, folder)


def watch_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Run the watcher over everything available and return its committed decisions."""
    from ..streaming import watch as W

    work = new_work_folder(spark, "watch")
    W.watch_snapshots(spark, folder, work).awaitTermination()
    return W.snapshot_decisions(spark, work)


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run continuous ingest over everything available and return the appended records."""
    from ..streaming import watch as W

    work = new_work_folder(spark, "ingest")
    W.ingest_stream(spark, folder, work).awaitTermination()
    return W.ingested_records(spark, work)
