"""Change detection: the keyed state machine that decides, per poll, which rows
are bootstrapped, unchanged, held back as catch-up, or sent.

The state machine runs as relational steps.  A *step* is one complete poll of
one feed.  For each step we build the state it starts from (the stored
snapshot, prepared by rebind and key migration, for a feed's first step; the
previous step's stored rows otherwise), join it to the step's rows on
``(feed_id, poll_id, row_key)``, count the catch-up anomalies per step with a
partial aggregate, and resolve the decision with one ordered ``when`` chain.
All steps of all feeds run in the same few shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.presets import ChangePolicy
from ..functions.text import clean, nfkc, signature_pair
from ..session import cut_lineage, materialize
from .ingest import MOST_SENT, row_key, with_canonical_title

ROW_KEY = ["feed_id", "poll_id", "row_key"]
STATE_COLUMNS = ["feed_id", "row_key", "sheet_name", "row_number", "command", "sheet_order", "last_seen_at"]


ACTIONABLE_COLUMNS = ["feed_id", "poll_id", "sheet_id", "sheet_name", "sheet_order", "row_number", "row_key", "command"]


def actionable_rows(records: DataFrame, watched_column: str, keep_values: bool = False) -> DataFrame:
    """Records whose watched cell is non-empty; a tab without the column gives none."""
    command = F.coalesce(F.try_element_at("values", F.lit(watched_column)), F.lit(""))
    cols = ACTIONABLE_COLUMNS + (["values"] if keep_values else [])
    return records.withColumn("command", command).filter(F.col("command") != "").select(*cols)


def sign_rows(actionable: DataFrame) -> DataFrame:
    """Add ``signature`` = NFKC(command) and ``resigned`` = NFKC(clean(signature))."""
    return (
        actionable.withColumn("_sig", signature_pair(F.col("command")))
        .withColumn("signature", F.col("_sig.signature"))
        .withColumn("resigned", F.col("_sig.resigned"))
        .drop("_sig")
    )


# ---------------------------------------------------------------- feed metadata


def initial_meta(bindings: DataFrame) -> DataFrame:
    """Stored metadata per feed: recorded workbook and the two flags."""
    return bindings.select(
        "feed_id",
        F.col("source_id").alias("recorded_source"),
        F.coalesce("initialized", F.lit(False)).alias("meta_initialized"),
        F.coalesce("keys_canonical", F.lit(True)).alias("meta_canonical"),
    )


def migrate_state_keys(state: DataFrame, bindings: DataFrame, months: DataFrame) -> DataFrame:
    """Re-key the state of feeds whose keys still use full month names.

    Rows that land on one new key are ordered by (sheet_order, old row_key);
    the last wins, and ``collisions`` counts rows whose command differs from the
    row just before it.  The window is per (feed, new key), a handful of rows.
    """
    legacy = bindings.filter(F.col("keys_canonical") == F.lit(False)).select("feed_id")
    return rekey_state(state, legacy, months)


def rekey_state(state: DataFrame, legacy: DataFrame, months: DataFrame) -> DataFrame:
    """Re-key the state rows of the ``legacy`` feeds; see ``migrate_state_keys``."""
    rows = state.join(legacy, "feed_id", "left_semi")
    rows = with_canonical_title(rows, months).withColumn("new_key", row_key())
    order = Window.partitionBy("feed_id", "new_key").orderBy("sheet_order", "row_key")
    rows = (
        rows.withColumn("_prev_cmd", F.lag("command").over(order))
        .withColumn("_changed", (F.col("_prev_cmd").isNotNull() & (F.col("_prev_cmd") != F.col("command"))).cast("int"))
        .withColumn("collisions", F.sum("_changed").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("_last", F.row_number().over(order.orderBy(F.desc("sheet_order"), F.desc("row_key"))))
    )
    return rows.filter(F.col("_last") == 1).select(
        "feed_id",
        F.col("new_key").alias("row_key"),
        "sheet_name",
        "row_number",
        "command",
        "sheet_order",
        "last_seen_at",
        F.col("collisions").cast("bigint").alias("collisions"),
    )


def migration_collisions(state: DataFrame, bindings: DataFrame, months: DataFrame) -> DataFrame:
    """Per non-canonical feed: rows before, keys after, commands lost to collisions."""
    legacy = bindings.filter(F.col("keys_canonical") == F.lit(False)).select("feed_id")
    before = state.join(legacy, "feed_id", "left_semi").groupBy("feed_id").agg(F.count(F.lit(1)).alias("rows_before"))
    after = (
        migrate_state_keys(state, bindings, months)
        .groupBy("feed_id")
        .agg(F.count(F.lit(1)).alias("keys_after"), F.sum("collisions").alias("collisions"))
    )
    return legacy.join(before, "feed_id", "left").join(after, "feed_id", "left").select(
        "feed_id",
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("keys_after", F.lit(0)).cast("bigint").alias("keys_after"),
        F.coalesce("collisions", F.lit(0)).cast("bigint").alias("collisions"),
    )


def prepared_state(state: DataFrame, meta: DataFrame, months: DataFrame) -> DataFrame:
    """Stored rows as a feed's first step sees them: legacy feeds re-keyed."""
    legacy = meta.filter(~F.col("meta_canonical")).select("feed_id")
    kept = state.join(legacy, "feed_id", "left_anti").select(*STATE_COLUMNS)
    migrated = rekey_state(state, legacy, months).select(*STATE_COLUMNS)
    return kept.unionByName(migrated)


# ---------------------------------------------------------------- steps


def rebind_sources(sequence: DataFrame, meta: DataFrame) -> DataFrame:
    """Per step: the cleaned polled workbook id, the one recorded before, and the action.

    ``none`` ignores a blank or unchanged id, ``record`` keeps the state on a
    first id, ``rebind`` empties the state and clears both flags.
    """
    w = Window.partitionBy("feed_id").orderBy("poll_rank").rowsBetween(Window.unboundedPreceding, -1)
    polled = clean("source_id")
    s = sequence.withColumn("polled_source", polled).join(meta.select("feed_id", "recorded_source"), "feed_id", "left")
    earlier = F.last(F.when(F.col("polled_source") != "", F.col("polled_source")), ignorenulls=True).over(w)
    s = s.withColumn("recorded_before", F.coalesce(earlier, F.col("recorded_source")))
    action = (
        F.when((F.col("polled_source") == "") | (F.col("polled_source") == F.col("recorded_before")), "none")
        .when(F.col("recorded_before").isNull(), "record")
        .otherwise("rebind")
    )
    return s.withColumn("source_action", action).drop("recorded_source")


def plan_steps(sequence: DataFrame, meta: DataFrame) -> DataFrame:
    """Attach to each step its rebind action and the initialised flag it starts with.

    ``sequence`` has feed_id, poll_id, polled_at, source_id and poll_rank
    (1 = the first step of this run for the feed) and next_poll_id.
    """
    s = rebind_sources(sequence, meta).join(
        meta.select("feed_id", "meta_initialized"), "feed_id", "left"
    )
    rebind = F.col("source_action") == "rebind"
    initialized = (
        F.when(rebind, F.lit(False))
        .when(F.col("poll_rank") == 1, F.coalesce("meta_initialized", F.lit(False)))
        .otherwise(F.lit(True))
    )
    return s.withColumn("rebind", rebind).withColumn("initialized", initialized).drop("meta_initialized")


def step_rows(signed: DataFrame, steps: DataFrame) -> DataFrame:
    """The signed actionable rows of the polls that are steps of this run.

    ``carried`` tells whether the feed's next step starts from them, which it does unless it rebinds.
    """
    signed = signed.select(*ACTIONABLE_COLUMNS, "signature", "resigned")
    in_order = Window.partitionBy("feed_id").orderBy("poll_rank")
    follows = (F.lead("poll_id").over(in_order) == F.col("next_poll_id")) & ~F.lead("rebind").over(in_order)
    steps = steps.withColumn("carried", F.coalesce(follows, F.lit(False)))
    return signed.join(
        steps.select("feed_id", "poll_id", "poll_rank", "next_poll_id", "polled_at", "carried"), ["feed_id", "poll_id"]
    )


def _initial_prev(steps: DataFrame, start_state: DataFrame) -> DataFrame:
    """Start state of every feed's first step, unless that step rebinds."""
    first = steps.filter((F.col("poll_rank") == 1) & ~F.col("rebind")).select("feed_id", "poll_id")
    return (
        start_state.join(first, "feed_id")
        .withColumn("prev_norm", nfkc(clean("command")))
        .select("feed_id", "poll_id", "row_key", F.col("command").alias("prev_command"), "prev_norm", F.lit(False).alias("prev_failed"))
    )


def _shifted(stored: DataFrame) -> DataFrame:
    """Stored rows of each step, handed to the feed's next step unless it rebinds."""
    return stored.filter("carried").select(
        "feed_id",
        F.col("next_poll_id").alias("poll_id"),
        "row_key",
        F.col("stored_command").alias("prev_command"),
        F.col("stored_norm").alias("prev_norm"),
        F.col("failed").alias("prev_failed"),
    )


def join_rows(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two tables of watched rows on ``ROW_KEY``, always by shuffling.

    Stored rows repeat so much that their files are a small part of their size in memory.  Judged by the files, Spark would
    build a table of millions of rows in the driver and send it to every executor.
    """
    return left.join(right.hint("merge"), ROW_KEY, how)


def likely_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The watched rows that ``wanted`` names, and a few others, found without shuffling ``rows``.

    Each wanted row marks one bit, chosen by the hash of its key, in a table that is sent to every task.  The table has at
    most ``MOST_SENT`` rows of 64 bits; the more rows are wanted, the more others share a marked bit.  A join on ``ROW_KEY``
    then leaves the wanted rows alone, and need not shuffle the rest.
    """
    bits = max(64, min(8 * wanted.count(), 64 * MOST_SENT))
    bit = F.pmod(F.xxhash64(*ROW_KEY), F.lit(bits).cast("bigint"))
    place, at = F.shiftright(bit, 6).alias("_place"), (bit % 64).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), at)
    marks = wanted.select(place, mark.alias("_mark")).groupBy("_place").agg(F.bit_or("_mark").alias("_marks"))
    found = rows.select("*", place).join(F.broadcast(marks), "_place").filter(F.getbit("_marks", at) == 1)
    return found.select(*rows.columns)


def missing_per_step(compared: DataFrame, name: str) -> DataFrame:
    """Per step, the rows without a usable previous command."""
    missing = F.col("prev_command").isNull() | (F.col("prev_command") == "")
    return compared.groupBy("feed_id", "poll_id").agg(F.count_if(missing).alias(name))


def decide(rows: DataFrame, prev: DataFrame | None, steps: DataFrame, policy: ChangePolicy) -> tuple[DataFrame, DataFrame]:
    """One decision per row, and the catch-up gate per step.

    Returns ``(decisions, gate)``.  The gate count is a partial aggregate per
    (feed_id, poll_id), joined back to the rows, so a poll with millions of
    rows is counted in parallel rather than in one window partition.

    Without ``prev``, ``rows`` is a stored table that already has the previous commands; the gate is then stored too, so that
    Spark sees how small it is and leaves the rows in place.  If ``rows`` is a part of the steps' rows, ``missing_elsewhere``
    in ``steps`` counts the others without a usable previous command.
    """
    j = rows if prev is None else join_rows(rows, prev, "left")
    elsewhere = F.coalesce("missing_elsewhere", F.lit(0)) if "missing_elsewhere" in steps.columns else F.lit(0)
    missing = F.coalesce("missing", F.lit(0)) + elsewhere
    gate = (
        steps.join(missing_per_step(j, "missing"), ["feed_id", "poll_id"], "left")
        .select("feed_id", "poll_id", "initialized", F.when(F.col("initialized"), missing).otherwise(F.lit(0)).cast("bigint").alias("anomalies"))
        .withColumn("gate_on", gate_on(policy))
    )
    if prev is None:
        gate = materialize(gate, "gate")
    decisions = j.join(gate, ["feed_id", "poll_id"]).withColumn("action", decided_action(policy))
    return decisions, gate


def gate_on(policy: ChangePolicy) -> Column:
    """Whether a step holds back its anomalies as catch-up."""
    threshold = int(policy.catchup_threshold)
    return F.col("initialized") & F.lit(threshold > 0 and not policy.every_poll) & (F.col("anomalies") > threshold)


def decided_action(policy: ChangePolicy) -> Column:
    """A row's action under ``policy``, from its signature, its previous command and its step's flag and anomalies."""
    missing = F.col("prev_command").isNull() | (F.col("prev_command") == "")
    matches = F.col("prev_command").isNotNull() & (
        (F.col("signature") == F.col("prev_command")) | (F.col("signature") == F.col("prev_norm"))
    )
    return (
        F.when(~F.col("initialized") & F.lit(not policy.bootstrap_send), "bootstrap")
        .when(matches & F.lit(not policy.every_poll), "unchanged")
        .when(gate_on(policy) & missing, "catchup")
        .otherwise("send")
    )


def restore_stored(decisions: DataFrame) -> DataFrame:
    """What each row leaves in the state: the signature, unless its send failed."""
    failed = (F.col("action") == "send") & F.col("failed")
    return decisions.withColumn(
        "stored_command", F.when(failed, F.coalesce("prev_command", F.lit(""))).otherwise(F.col("signature"))
    ).withColumn("stored_norm", F.when(failed, F.coalesce("prev_norm", F.lit(""))).otherwise(F.col("resigned")))


def failed_deliveries(send_log: DataFrame) -> DataFrame:
    """(poll_id, row_key) pairs whose log has rows and none of them ok."""
    return (
        send_log.groupBy("poll_id", "row_key")
        .agg(F.max(F.coalesce("ok", F.lit(False))).alias("any_ok"))
        .filter(~F.col("any_ok"))
        .select("poll_id", "row_key", F.lit(True).alias("failed"))
    )


@dataclass
class StepRun:
    """Result of running the state machine over a set of steps."""

    steps: DataFrame      # one row per step: feed_id, poll_id, poll_rank, initialized, rebind, ...
    prev: DataFrame       # start state rows of every step
    decisions: DataFrame  # one row per actionable row of every step, with action and stored command
    gate: DataFrame       # anomalies and gate_on per step


def run_steps(
    signed: DataFrame,
    sequence: DataFrame,
    start_state: DataFrame,
    meta: DataFrame,
    policy: ChangePolicy,
    send_log: DataFrame | None = None,
) -> StepRun:
    """Run the keyed state machine over every step of every feed.

    Without a send log every delivery succeeds, so each step's start state is
    the previous step's rows and one pass decides everything.  With a log, a
    failed send keeps the old command, so a step depends on the decisions
    before it.  Only rows with a failed delivery can leave another command than
    their own, so only they and the rows right after them can meet another
    previous command than in that pass.  We iterate to the fixed point over
    these few rows: each round recomputes those of the feeds that the last one
    changed; round r is exact for every feed's first r steps, and we stop once
    no feed changes.  The steps depend on each other only forward in time, so
    the fixed point is unique and equals the sequential result; it is reached
    after at most as many rounds as the longest feed has steps, and usually
    after a few.  Then all rows are decided with the catch-up gates that
    result.  The rows of a long history are shuffled once, to meet their
    previous commands, and written to the checkpoint folder.
    """
    steps = plan_steps(sequence, meta)
    # With one step per feed the first pass is already exact: a failure only
    # changes what is stored, which no later step of this run reads.
    longest = int(steps.agg(F.max("poll_rank")).first()[0] or 0)
    failures = None if send_log is None else failed_deliveries(send_log)
    if longest > 1:
        # Stored, these tables show how small they are, so the rows need not be shuffled to meet them.
        steps = cut_lineage(steps)
        failures = None if failures is None else cut_lineage(failures)
    rows = step_rows(signed, steps)
    if failures is not None:
        rows = rows.join(failures, ["poll_id", "row_key"], "left")
    rows = rows.withColumn("failed", F.coalesce(F.col("failed") if failures is not None else F.lit(None), F.lit(False)))
    first_prev = _initial_prev(steps, start_state)
    no_failure = rows.withColumn("stored_command", F.col("signature")).withColumn("stored_norm", F.col("resigned"))
    prev = first_prev.unionByName(_shifted(no_failure))
    if longest <= 1:
        decisions, gate = decide(rows, prev, steps, policy)
        return StepRun(steps, prev, restore_stored(decisions), gate)

    compared = cut_lineage(join_rows(rows, prev, "left"))
    decisions, gate = decide(compared, None, steps, policy)
    decisions = restore_stored(decisions)
    if send_log is None:
        return StepRun(steps, prev, decisions, gate)

    def of(df: DataFrame, feeds: DataFrame) -> DataFrame:
        return df.join(feeds, "feed_id", "left_semi")

    open_rows = F.col("failed") | F.coalesce("prev_failed", F.lit(False))
    decided = cut_lineage(decisions.filter(open_rows))
    unsettled = cut_lineage(decided.filter((F.col("action") == "send") & F.col("failed")).select("feed_id").distinct())
    if unsettled.isEmpty():
        return StepRun(steps, prev, decisions, gate)
    others = compared.filter(~open_rows)
    open_steps = cut_lineage(steps.join(missing_per_step(others, "missing_elsewhere"), ["feed_id", "poll_id"], "left"))
    own = decided.select(*rows.columns)
    kept_prev = decided.filter(~F.coalesce("prev_failed", F.lit(False))).select(*prev.columns)
    settled = decided.join(unsettled, "feed_id", "left_anti").select(*compared.columns)
    for _ in range(longest):
        if unsettled.isEmpty():
            break
        before = of(decided, unsettled)
        own_prev = of(kept_prev, unsettled).unionByName(_shifted(before.filter("failed")))
        decided = cut_lineage(restore_stored(decide(of(own, unsettled), own_prev, of(open_steps, unsettled), policy)[0]))
        changed = join_rows(
            decided.select(*ROW_KEY, F.col("stored_command").alias("a"), F.col("action").alias("x")),
            before.select(*ROW_KEY, F.col("stored_command").alias("b"), F.col("action").alias("y")),
        ).filter((F.col("a") != F.col("b")) | (F.col("x") != F.col("y")))
        unsettled = cut_lineage(changed.select("feed_id").distinct())
        settled = settled.unionByName(decided.join(unsettled, "feed_id", "left_anti").select(*compared.columns))
    decisions, gate = decide(others.unionByName(settled), None, steps, policy)
    decisions = restore_stored(decisions)
    return StepRun(steps, first_prev.unionByName(_shifted(decisions)), decisions, gate)


def first_sequence(polls: DataFrame) -> DataFrame:
    """Each feed's first complete poll as a one-step run."""
    from .ingest import first_polls

    return first_polls(polls).select(
        "feed_id", "poll_id", "polled_at", "source_id", "poll_rank", F.lit(None).cast("bigint").alias("next_poll_id")
    )


def all_sequence(polls: DataFrame) -> DataFrame:
    """Every complete poll of every feed, as consecutive steps."""
    from .ingest import poll_sequence

    return poll_sequence(polls).select("feed_id", "poll_id", "polled_at", "source_id", "poll_rank", "next_poll_id")
