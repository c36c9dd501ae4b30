"""The composed watch job: ingest, sign, decide, render and report.

``WatchJob`` wires the operators over one folder of input tables and keeps
each intermediate DataFrame once, so every report that needs, say, the first
poll's decisions shares one logical plan for them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.presets import WatchConfig
from ..operators import changes as C
from ..operators import ingest as I
from ..operators import monitor as M
from ..operators import render as R
from ..session import materialize
from ..sources.tables import Inputs


@dataclass
class WatchJob:
    inputs: Inputs
    config: WatchConfig = field(default_factory=WatchConfig)

    def for_polls(self, chosen: DataFrame) -> WatchJob:
        """The same job over the chosen polls (feed_id, poll_id) alone, so that ingest reads no other poll's grid."""
        manifest = self.inputs.polls.join(chosen.select("feed_id", "poll_id"), ["feed_id", "poll_id"], "left_semi")
        return WatchJob(self.inputs.with_polls(materialize(manifest, "manifest")), self.config)

    def for_first_polls(self) -> WatchJob:
        return self.for_polls(C.first_sequence(self.inputs.polls))

    def with_config(self, config: WatchConfig) -> WatchJob:
        """The same polls under other settings; both jobs share the signed rows if they watch the same column."""
        other = WatchJob(self.inputs, config)
        other.ingest = self.ingest
        if config.watched_column == self.config.watched_column:
            other.signed = self.signed
        return other

    # ------------------------------------------------------------ ingest

    @cached_property
    def ingest(self) -> I.IngestResult:
        return I.ingest_polls(self.inputs)

    @property
    def records(self) -> DataFrame:
        return self.ingest.records

    @cached_property
    def actionable(self) -> DataFrame:
        return C.actionable_rows(self.records, self.config.watched_column)

    @cached_property
    def signed(self) -> DataFrame:
        """Signed actionable rows with their record values, written once per job.

        The change engine, the gate count and rendering all read these rows; a
        columnar copy in the checkpoint folder lets each read take only the
        columns it needs instead of re-running ingest and the NFKC UDF.
        """
        rows = C.actionable_rows(self.records, self.config.watched_column, keep_values=True)
        return materialize(C.sign_rows(rows), "signed")

    @cached_property
    def failed_loads(self) -> DataFrame:
        """Polls (feed_id, poll_id) that cannot be read, because their feed's tab selector matches no tab."""
        found = I.failed_loads(self.inputs.polls, self.inputs.tabs, self.inputs.bindings)
        return materialize(found, "failed-loads")

    @cached_property
    def rows_read(self) -> DataFrame:
        """Records per poll, counted once per job."""
        return materialize(self.records.groupBy(*I.POLL_KEY).agg(F.count(F.lit(1)).alias("read")), "rows-read")

    @cached_property
    def fingerprints(self) -> DataFrame:
        """The fingerprint of every poll's watched column, computed once per job."""
        return materialize(M.snapshot_fingerprint(self.inputs.polls, self.signed), "fingerprints")

    @cached_property
    def sequence(self) -> DataFrame:
        return I.poll_sequence(self.inputs.polls)

    @cached_property
    def meta(self) -> DataFrame:
        return C.initial_meta(self.inputs.bindings)

    @cached_property
    def start_state(self) -> DataFrame:
        return C.prepared_state(self.inputs.state, self.meta, self.inputs.months)

    # ------------------------------------------------------------ runs

    def _run(self, sequence: DataFrame, with_log: bool) -> C.StepRun:
        return C.run_steps(
            self.signed,
            sequence,
            self.start_state,
            self.meta,
            self.config.policy,
            send_log=self.inputs.send_log if with_log else None,
        )

    @cached_property
    def first_run(self) -> C.StepRun:
        """Each feed's first complete poll, deliveries assumed successful."""
        return self._run(C.first_sequence(self.inputs.polls), with_log=False)

    @cached_property
    def first_run_delivered(self) -> C.StepRun:
        """Each feed's first complete poll with real delivery outcomes (one step, exact)."""
        return self._run(C.first_sequence(self.inputs.polls), with_log=True)

    @cached_property
    def history(self) -> C.StepRun:
        """Every complete poll in order, deliveries assumed successful."""
        return self._run(C.all_sequence(self.inputs.polls), with_log=False)

    @cached_property
    def history_delivered(self) -> C.StepRun:
        """Every complete poll in order with real delivery outcomes."""
        return self._run(C.all_sequence(self.inputs.polls), with_log=True)

    # ------------------------------------------------------------ rendering

    def with_values(self, decisions: DataFrame) -> DataFrame:
        """Join decided rows back to their record values, late, for rendering."""
        rec = self.signed.select("feed_id", "poll_id", "row_key", "values")
        return C.join_rows(decisions, rec)

    def with_few_values(self, decisions: DataFrame) -> DataFrame:
        """``with_values`` for a small part of a long history: the values of the other rows are not shuffled."""
        decisions = materialize(decisions, "few-rows")
        rec = self.signed.select("feed_id", "poll_id", "row_key", "values")
        return C.join_rows(decisions, C.likely_rows(rec, decisions))

    def rendered(self, run: C.StepRun) -> DataFrame:
        sends = run.decisions.filter(F.col("action") == "send")
        return R.render_rows(self.with_values(sends), self.config.brand)

    def rendered_history(self) -> DataFrame:
        """Every notice of the whole history, deliveries assumed successful."""
        sends = self.history.decisions.filter(F.col("action") == "send")
        return R.render_rows(self.with_few_values(sends), self.config.brand)

    def outbox(self, run: C.StepRun) -> DataFrame:
        r = R.delivery_order(self.rendered(run).filter(F.col("error").isNull()))
        chats = self.inputs.bindings.select("feed_id", "chat_id")
        return r.join(chats, "feed_id", "left").withColumn("notice_id", R.notice_id()).select(
            "feed_id", "poll_id", "row_key", "seq", "template", "text", "chat_id", "notice_id", "signature"
        )

    # ------------------------------------------------------------ state

    def next_state(self, run: C.StepRun) -> DataFrame:
        """Stored snapshot after the run: last step's stored rows, others carried over."""
        last = run.steps.filter(F.col("next_poll_id").isNull()).select("feed_id", "poll_id")
        stored = run.decisions.join(last, ["feed_id", "poll_id"]).select(
            "feed_id",
            "row_key",
            "sheet_name",
            "row_number",
            "sheet_order",
            F.col("polled_at").alias("last_seen_at"),
            F.col("stored_command").alias("command"),
        )
        untouched = self.inputs.state.join(run.steps.select("feed_id").distinct(), "feed_id", "left_anti").select(
            "feed_id", "row_key", "sheet_name", "row_number", "sheet_order", "last_seen_at", "command"
        )
        return stored.unionByName(untouched)

    def next_feed_meta(self, run: C.StepRun) -> DataFrame:
        return self.next_feed_meta_of(run.steps)

    def next_feed_meta_of(self, steps: DataFrame) -> DataFrame:
        """Feed metadata after the steps; feeds without steps keep theirs."""
        src = F.when(F.col("polled_source") != "", F.col("polled_source"))
        per_feed = steps.groupBy("feed_id").agg(
            F.max(F.struct("polled_at", "poll_id")).alias("last"),
            F.max(F.when(src.isNotNull(), F.struct("polled_at", "poll_id", src.alias("src")))).alias("last_src"),
        )
        b = self.inputs.bindings.select(
            "feed_id", F.col("source_id").alias("b_source"), F.col("initialized").alias("b_init"),
            F.col("keys_canonical").alias("b_canon"),
        )
        j = per_feed.join(b, "feed_id", "full")
        polled = F.col("last").isNotNull()
        return j.select(
            "feed_id",
            F.when(polled, F.coalesce(F.col("last_src.src"), F.col("b_source"))).otherwise(F.col("b_source")).alias("source_id"),
            F.when(polled, F.lit(True)).otherwise(F.col("b_init")).alias("initialized"),
            F.when(polled, F.lit(True)).otherwise(F.col("b_canon")).alias("keys_canonical"),
            F.col("last.poll_id").alias("last_poll_id"),
            F.col("last.polled_at").alias("last_polled_at"),
        )

    def metrics(self, run: C.StepRun) -> DataFrame:
        """Eight counters per step of a run with real delivery outcomes."""
        key = ["feed_id", "poll_id"]
        d = run.decisions.groupBy(*key).agg(
            F.count(F.lit(1)).alias("with_command"),
            F.count_if((F.col("action") == "send") & ~F.col("failed")).alias("sent"),
            F.count_if(F.col("action") == "unchanged").alias("unchanged"),
            F.count_if(F.col("action").isin("bootstrap", "catchup")).alias("silent"),
        )
        prev = run.prev.groupBy(*key).agg(F.count(F.lit(1)).alias("previous_keys"))
        base = run.steps.select(*key, "initialized").join(run.gate.select(*key, "anomalies"), key, "left")
        out = base.join(self.rows_read, key, "left").join(d, key, "left").join(prev, key, "left")

        def z(c: str) -> F.Column:
            return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

        return out.select(
            "feed_id", "poll_id", z("read"), z("with_command"), z("sent"), z("previous_keys"),
            F.coalesce(F.col("with_command"), F.lit(0)).cast("bigint").alias("next_keys"),
            z("unchanged"), z("anomalies"), z("silent"), "initialized",
        )


def canonical_of_key(key: str = "row_key") -> F.Column:
    """The canonical title part of a ``title:row`` key."""
    return F.regexp_extract(F.col(key), r"^(.*):[0-9]+$", 1)


def runs_of(rows: DataFrame, sequence: DataFrame) -> DataFrame:
    """Validity intervals of each row's signature across consecutive polls."""
    w = Window.partitionBy("feed_id", "row_key").orderBy("poll_rank")
    r = rows.select("feed_id", "row_key", "poll_rank", "signature", "polled_at").withColumn(
        "start",
        (F.lag("poll_rank").over(w).isNull())
        | (F.lag("poll_rank").over(w) != F.col("poll_rank") - 1)
        | (F.lag("signature").over(w) != F.col("signature")),
    ).withColumn("run", F.sum(F.col("start").cast("int")).over(w))
    agg = r.groupBy("feed_id", "row_key", "run").agg(
        F.min(F.struct("poll_rank", "polled_at", "signature")).alias("first"),
        F.max("poll_rank").alias("last_rank"),
        F.count(F.lit(1)).alias("polls"),
    )
    nxt = sequence.select("feed_id", F.col("poll_rank").alias("last_rank"), F.col("next_polled_at").alias("valid_to"))
    return agg.join(nxt, ["feed_id", "last_rank"], "left").select(
        "feed_id",
        "row_key",
        F.col("first.polled_at").alias("valid_from"),
        F.col("first.signature").alias("signature"),
        "valid_to",
        F.col("polls").cast("bigint"),
    )
