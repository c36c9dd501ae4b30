"""Structured Streaming jobs over the poll manifest.

The manifest row of a poll is written after its tabs and grid rows, so it is the signal that a snapshot is complete.  The
jobs read the manifest as a file stream and ingest the polls of a micro-batch with the batch operators.

* ``watch_snapshots`` decides them with keyed state that Spark keeps per feed.
* ``run_watcher`` sends their notices, and lets the answers decide what is stored.
* ``ingest_stream`` only keeps their records, and ``follow_exports`` does so for workbooks exported as CSV files.  Every attempt at a micro-batch writes fresh folders named by the batch id and
  an attempt token, then commits a version of a ``VersionedStore`` whose ``progress`` table lists the attempt that covers
  each batch.  A committed batch is skipped when Spark replays it after a restart; files of a dead attempt are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.presets import WatchConfig
from ..functions.text import clean, nfkc
from ..operators import changes as C
from ..operators import ingest as I
from ..operators import render as R
from ..operators.delivery import Transport
from ..plans.service import PollService, append_new
from ..plans.watch import WatchJob
from ..session import configure, materialize
from ..sources.csv_exports import exported_tables, finished_exports
from ..sources.store import VersionedStore, path_exists
from ..sources.tables import SCHEMAS, Inputs, table_path
from .feed_state import ARRIVED_SCHEMA, DECIDED_SCHEMA, FeedWatcher

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
LOWEST_ID = -(2**63)
PROGRESS_SCHEMA = "batch_id bigint, attempt string"
ARRIVAL_SCHEMA = SCHEMAS["sheet_polls"] + ", status string"
ARRIVAL_COLUMNS = ["poll_id", "feed_id", "source_id", "polled_at", "received_at", "status"]
DECISION_COLUMNS = ["feed_id", "poll_id", "row_key", "signature", "action"]


def manifest_glob(folder: str) -> str:
    """Stream path of the manifest: a glob, so it matches a single file or a folder of parts."""
    return table_path(folder, "sheet_polls") + "*"


def manifest_stream(spark: SparkSession, manifest_path: str, max_files: int | None = None) -> DataFrame:
    """The manifest as a file stream; new files under the path arrive as new polls."""
    reader = spark.readStream.schema(SCHEMAS["sheet_polls"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(manifest_path)


class _Progress:
    """Committed versions of one streaming job: its tables and the batches they cover.

    ``attempt`` names this process's attempt at the batch being handled; each
    ``_Progress`` object is used for one micro-batch call at most.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = VersionedStore(spark, f"{self.root}/versions")
        self.attempt = uuid.uuid4().hex[:12]

    def batches(self) -> DataFrame | None:
        return self.store.read("progress", PROGRESS_SCHEMA)

    def done(self, batch_id: int) -> bool:
        b = self.batches()
        return b is not None and b.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def batch_folder(self, kind: str, batch_id: int, attempt: str | None = None) -> str:
        return f"{self.root}/{kind}/batch={batch_id}/attempt={attempt or self.attempt}"

    def read_batches(self, kind: str, schema: str | None = None) -> DataFrame | None:
        b = self.batches()
        if b is None:
            return None
        # One small row per committed micro-batch: the list of folders to read.
        done = sorted((r.batch_id, r.attempt) for r in b.collect())
        paths = [self.batch_folder(kind, i, a) for i, a in done]
        reader = self.spark.read.option("basePath", f"{self.root}/{kind}")
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def commit(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        prior = self.batches()
        me = self.spark.createDataFrame([(int(batch_id), self.attempt)], PROGRESS_SCHEMA)
        progress = me if prior is None else prior.unionByName(me)
        self.store.commit({**tables, "progress": progress})


# ---------------------------------------------------------------- snapshots


def _arrivals(batch: DataFrame, seen: DataFrame | None, meta: DataFrame) -> DataFrame:
    """Classify newly arrived polls as processed or late, in arrival order.

    A poll is processed only if it was polled after every poll of its feed
    that arrived before it (the running maximum of polled_at in arrival order,
    seeded with the feed's last processed poll).
    """
    polls = batch.dropDuplicates(["poll_id"])
    if seen is not None:
        polls = polls.join(seen.select("poll_id"), "poll_id", "left_anti")
    w = Window.partitionBy("feed_id").orderBy("received_at", "poll_id").rowsBetween(Window.unboundedPreceding, -1)
    polls = polls.join(meta.select("feed_id", "last_polled_at"), "feed_id", "left")
    bar = F.greatest(F.max("polled_at").over(w), F.col("last_polled_at"))
    return polls.withColumn(
        "status", F.when(bar.isNull() | (F.col("polled_at") > bar), "processed").otherwise("late")
    ).drop("last_polled_at")


def _write_arrivals(inputs: Inputs, config: WatchConfig, batch: DataFrame, path: str) -> None:
    """Ingest the polls of a micro-batch and append their actionable rows, signed and rendered, to the table at ``path``.

    A poll lies in one file, so a reader finds all of it or nothing.  Repeating a batch appends its polls again; the
    stateful stream behind it takes each poll once.
    """
    polls = batch.dropDuplicates(["poll_id"])
    job = WatchJob(inputs.with_polls(polls), config)
    rows = R.render_rows(job.signed, config.brand).join(C.failed_deliveries(inputs.send_log), ["poll_id", "row_key"], "left")
    rows = rows.withColumn("undelivered", F.coalesce("failed", F.lit(False))).drop("sheet_id", "sheet_name")
    unreadable = job.failed_loads.select("poll_id", F.lit(True).alias("_unreadable"))
    manifest = polls.join(unreadable, "poll_id", "left").select(
        "feed_id", "poll_id",
        F.unix_micros("polled_at").alias("polled_at"),
        F.unix_micros("received_at").alias("received_at"),
        clean("source_id").alias("source"),
        F.coalesce("_unreadable", F.lit(False)).alias("unreadable"),
    )
    arrived = manifest.join(rows, ["feed_id", "poll_id"], "left").select(*_names(ARRIVED_SCHEMA))
    arrived.repartition("feed_id", "poll_id").write.option("maxRecordsPerFile", 0).mode("append").parquet(path)


def _stored_feeds(inputs: Inputs) -> DataFrame:
    """What is stored about every feed before the stream's first poll, one row per feed."""
    meta = C.initial_meta(inputs.bindings)
    state = C.prepared_state(inputs.state, meta, inputs.months).withColumn("resigned", nfkc(clean("command")))
    commands = state.groupBy("feed_id").agg(F.collect_list(F.struct("row_key", "command", "resigned")).alias("commands"))
    return meta.join(commands, "feed_id", "full").select(
        "feed_id",
        F.col("recorded_source").alias("source"),
        F.coalesce("meta_initialized", F.lit(False)).alias("initialized"),
        "commands",
    )


def _names(schema: str) -> list[str]:
    return T.StructType.fromDDL(schema).names


def watch_snapshots(
    spark: SparkSession,
    inputs_folder: str,
    work: str,
    config: WatchConfig | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the watcher: each arriving complete poll is decided against its feed's stored rows.

    One stream ingests arriving polls to ``work``/rows; a second decides them with the state that Spark keeps per feed (see
    ``feed_state``) and appends the decisions, with the notices sent, to ``work``/decisions.  Both resume from their
    checkpoints, and the decisions of a micro-batch, its state and its progress count together or not at all.

    With ``available_now`` the first stream has ended when this returns, and the returned second one ends by itself.
    Otherwise both run on, every 15 seconds; stop the returned one first, then the other among ``spark.streams.active``.
    """
    configure(spark)
    config, inputs = config or WatchConfig(), Inputs(spark, inputs_folder)
    trigger = {"availableNow": True} if available_now else {"processingTime": "15 seconds"}

    def ingest(batch: DataFrame, batch_id: int) -> None:
        _write_arrivals(Inputs(batch.sparkSession, inputs_folder), config, batch, f"{work}/rows")

    stream = manifest_stream(spark, manifest_glob(inputs_folder), max_files)
    arriving = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{work}/checkpoint/rows")
    arriving = arriving.trigger(**trigger).start()
    if available_now:
        arriving.awaitTermination()
    if not path_exists(spark, f"{work}/rows"):  # the second stream needs a folder to watch
        spark.createDataFrame([], ARRIVED_SCHEMA).write.mode("append").parquet(f"{work}/rows")

    rows = spark.readStream.schema(ARRIVED_SCHEMA).parquet(f"{work}/rows").groupBy("feed_id")
    stored = materialize(_stored_feeds(inputs), "stored-feeds")
    decided = rows.transformWithState(FeedWatcher(config.policy), DECIDED_SCHEMA, "append", "none", stored.groupBy("feed_id"))
    writer = decided.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint/decisions")
    # A query keeps the settings it was started with.  Keyed state of this kind needs this state store.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.trigger(**trigger).start(f"{work}/decisions")
    finally:
        spark.conf.set(STATE_STORE, before)


def _decided(spark: SparkSession, work: str) -> DataFrame:
    if not path_exists(spark, f"{work}/decisions/_spark_metadata"):
        return spark.createDataFrame([], DECIDED_SCHEMA)
    return spark.read.schema(DECIDED_SCHEMA).parquet(f"{work}/decisions")


def snapshot_decisions(spark: SparkSession, work: str) -> DataFrame:
    """One decision per actionable row of every poll that the watcher processed."""
    return _decided(spark, work).where("action != 'late'").select(*DECISION_COLUMNS)


def snapshot_outbox(spark: SparkSession, inputs_folder: str, work: str) -> DataFrame:
    """The notices of the watcher's polls, numbered in delivery order per poll."""
    chats = Inputs(spark, inputs_folder).bindings.select("feed_id", "chat_id")
    sent = _decided(spark, work).where("text is not null").join(chats, "feed_id", "left")
    return sent.withColumn("notice_id", R.notice_id()).withColumn("delivered", F.col("action") == "sent").select(
        "feed_id", "poll_id", "row_key", "seq", "template", "text", "chat_id", "notice_id", "delivered"
    )


def late_arrivals(spark: SparkSession, work: str) -> DataFrame:
    """Polls (feed_id, poll_id) the watcher skipped because a later-polled one had arrived first."""
    return _decided(spark, work).where("action = 'late'").select("feed_id", "poll_id")


# ---------------------------------------------------------------- live service


def run_watcher(
    spark: SparkSession,
    inputs_folder: str,
    work: str,
    transport: Transport | None = None,
    config: WatchConfig | None = None,
    available_now: bool = True,
    max_files: int | None = None,
    monitored: bool = True,
    hint_interval: float = 600,
) -> StreamingQuery:
    """Start the live service: each arriving poll's notices are sent, and the answers decide the stored state.

    Polls are taken and skipped as in ``watch_snapshots``.  A micro-batch with several polls of a feed takes them one
    after another.  Which polls a micro-batch accepts is written before the first of them is processed, so a batch
    repeated after a crash goes on with the same ones; see ``plans.service`` for what happens within a poll.  Without a
    transport, the outcomes recorded in the send log are replayed.

    While ``monitored``, every poll's counters, fingerprint and alerts are written as it is processed; see
    ``PollService.reports``.  A feed's idle hints are at least ``hint_interval`` seconds apart, also across restarts.
    """
    configure(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        service = PollService(session, work, config, transport, hint_interval)
        inputs = Inputs(session, inputs_folder)
        arrived = _arrivals(batch, None, service.feed_meta(inputs)).select(*ARRIVAL_COLUMNS)
        arrived = append_new(arrived, f"{work}/arrivals/batch={batch_id}", "poll_id", ARRIVAL_SCHEMA)
        accepted = arrived.filter(F.col("status") == "processed").drop("status")
        job = WatchJob(inputs.with_polls(accepted), service.config)
        while service.run_next(job, monitored=monitored):
            pass

    stream = manifest_stream(spark, manifest_glob(inputs_folder), max_files)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


# ---------------------------------------------------------------- records


def _ingest_batch(progress: _Progress, polls: DataFrame, batch_id: int, tables_of: Callable[[DataFrame, int], Inputs]) -> None:
    """Append the records of the polls that no earlier micro-batch brought.

    ``tables_of`` gives the tables of such polls, and of all others from a poll id on that no micro-batch has covered yet.

    Grid rows of polls without a manifest row are quarantined up to the highest poll id that has arrived; later polls may
    still be waiting for theirs.
    """
    if progress.done(batch_id):
        return
    spark = progress.spark
    seen_before = progress.store.read("seen", "poll_id bigint")
    polls = polls.dropDuplicates(["poll_id"])
    if seen_before is not None:
        polls = polls.join(seen_before, "poll_id", "left_anti")
    polls_path = progress.batch_folder("polls", batch_id)
    polls.write.mode("errorifexists").parquet(polls_path)
    polls = spark.read.schema(polls.schema).parquet(polls_path)
    highest = None if seen_before is None else seen_before.agg(F.max("poll_id")).first()[0]
    inputs = tables_of(polls, LOWEST_ID if highest is None else highest + 1)
    result = I.ingest_polls(inputs)
    result.records.write.mode("errorifexists").partitionBy("feed_id").parquet(progress.batch_folder("records", batch_id))
    seen = polls.select("poll_id")
    misses = result.quarantine.select("feed_id", "poll_id", "reason")
    if seen_before is not None:
        seen = seen_before.unionByName(seen)
        misses = misses.unionByName(progress.store.read("quarantine", "feed_id bigint, poll_id bigint, reason string"))
    # A poll quarantined for want of a manifest row may have got its row by now.
    arrived = seen.withColumn("reason", F.lit("no_manifest"))
    quarantine = misses.distinct().join(arrived, ["poll_id", "reason"], "left_anti")
    progress.commit(batch_id, {"seen": seen, "quarantine": quarantine.select("feed_id", "poll_id", "reason")})


def _start_ingest(
    arriving: DataFrame, work: str, available_now: bool, tables_of: Callable[[DataFrame, int], Inputs]
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(_Progress(batch.sparkSession, work), batch, batch_id, tables_of)

    writer = arriving.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


def ingest_stream(
    spark: SparkSession,
    inputs_folder: str,
    work: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start continuous ingest: records of each poll are appended once when its manifest row lands."""
    configure(spark)

    def tables_of(polls: DataFrame, since: int) -> Inputs:
        return Inputs(polls.sparkSession, inputs_folder).with_polls(polls, since)

    return _start_ingest(manifest_stream(spark, manifest_glob(inputs_folder), max_files), work, available_now, tables_of)


def follow_exports(
    spark: SparkSession,
    exports: str,
    inputs_folder: str,
    work: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start continuous ingest of the workbooks exported to the folder ``exports``; see ``sources.csv_exports``.

    An export is read when it is finished, and its records are appended once, however often it is delivered.  Feed bindings
    and month titles are tables in ``inputs_folder``.
    """
    configure(spark)

    def tables_of(polls: DataFrame, since: int) -> Inputs:
        inputs = Inputs(polls.sparkSession, inputs_folder)
        for name, table in exported_tables(polls, exports).items():
            inputs = inputs.with_table(name, materialize(table, "exported") if name == "sheet_cells" else table)
        return inputs

    return _start_ingest(finished_exports(spark, exports, max_files), work, available_now, tables_of)


def ingested_records(spark: SparkSession, work: str) -> DataFrame:
    """Records of every committed ingest batch."""
    schema = (
        "poll_id bigint, sheet_id bigint, sheet_name string, sheet_order bigint, row_number bigint, "
        "row_key string, values map<string,string>, feed_id bigint"
    )
    out = _Progress(spark, work).read_batches("records", schema)
    if out is None:
        return spark.createDataFrame([], schema).select(*I.RECORD_COLUMNS)
    return out.select(*I.RECORD_COLUMNS)
