"""Monitoring: fingerprints, digests, counters, alerts and poll-timing reports."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ingest import complete_polls, poll_sequence

EMPTY_FINGERPRINT = "e3b0c44298fc"
DIGEST_COLUMNS = ["feed_id", "poll_id", "rows", "fp"]


def fingerprint_strings(actionable_signed: DataFrame) -> DataFrame:
    """``sheet_name:row_number:signature`` per actionable row (raw tab title)."""
    return actionable_signed.select(
        "feed_id",
        "poll_id",
        F.concat_ws(":", "sheet_name", F.col("row_number").cast("string"), "signature").alias("s"),
    )


def _digests(batches):
    """Rows and fingerprint of each poll; strings come poll by poll and sorted, and only the hash so far is kept."""
    poll, rows, digest = None, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for key, strings in batch.groupby(["feed_id", "poll_id"], sort=False, dropna=False)["s"]:
            if key != poll:
                if rows:
                    done.append((*poll, rows, digest.hexdigest()[:12]))
                poll, rows, digest = key, 0, hashlib.sha256()
            digest.update((("|" if rows else "") + "|".join(strings)).encode())
            rows += len(strings)
        yield pd.DataFrame(done, columns=DIGEST_COLUMNS)
    if rows:
        yield pd.DataFrame([(*poll, rows, digest.hexdigest()[:12])], columns=DIGEST_COLUMNS)


def snapshot_fingerprint(polls: DataFrame, actionable_signed: DataFrame) -> DataFrame:
    """Truncated SHA-256 over the sorted, '|'-joined row strings of every complete poll.

    The hash needs a poll's strings in one sorted sequence.  Spark sorts them, spilling to disk if need be, and the hash takes
    them in as they come, so a large poll needs no more memory than a small one.  ``snapshot_digest`` is the alternative that
    can be computed in parts.
    """
    strings = fingerprint_strings(actionable_signed)
    in_order = strings.repartition("feed_id", "poll_id").sortWithinPartitions("feed_id", "poll_id", "s")
    per_poll = in_order.mapInPandas(_digests, "feed_id bigint, poll_id bigint, rows bigint, fp string")
    base = complete_polls(polls).select("feed_id", "poll_id")
    return base.join(per_poll, ["feed_id", "poll_id"], "left").select(
        "feed_id",
        "poll_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("fp", F.lit(EMPTY_FINGERPRINT)).alias("fingerprint"),
    )


def snapshot_digest(polls: DataFrame, actionable_signed: DataFrame) -> DataFrame:
    """Row count plus the exact sum of 60-bit row hashes, as decimal(38,0)."""
    h = F.conv(F.substring(F.sha2(F.col("s"), 256), 1, 15), 16, 10).cast("decimal(38,0)")
    per_poll = fingerprint_strings(actionable_signed).groupBy("feed_id", "poll_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(h).alias("digest")
    )
    base = complete_polls(polls).select("feed_id", "poll_id")
    return base.join(per_poll, ["feed_id", "poll_id"], "left").select(
        "feed_id",
        "poll_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("digest", F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("digest"),
    )


def feed_alerts(metrics: DataFrame) -> DataFrame:
    """Flood, idle and empty-state alerts from a poll's counters and start flag."""
    init = F.coalesce(F.col("initialized"), F.lit(False))
    return metrics.select(
        "feed_id",
        "poll_id",
        (init & (F.col("sent") >= 40) & (F.col("unchanged") == 0) & (F.col("with_command") >= 80)).alias("flood"),
        (init & (F.col("sent") == 0) & (F.col("with_command") > 0) & (F.col("unchanged") > 0)).alias("idle"),
        (init & (F.col("previous_keys") == 0)).alias("empty_state"),
    )


#: A feed's time line is cut into parts of this many intervals, which are worked on in parallel.
INTERVALS_PER_PART = 48
LONG_AGO = -(2**62)


def _part_ends(interval_us: int):
    """For each part: the last emission in it, by the event that emits first.

    Which event that is depends on earlier parts, but it lies within one interval of the part's first event or is the next one
    after.  Neighbouring events with the same end share a row, named by the latest of them.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for feed, part, times in zip(batch.feed_id, batch.part, batch.times, strict=True):
                first = times[: np.searchsorted(times, times[0] + interval_us) + 1]
                end = first.copy()
                while (following := np.searchsorted(times, end + interval_us)).min() < len(times):
                    goes_on = following < len(times)
                    end[goes_on] = times[following[goes_on]]
                differs = np.append(end[1:] != end[:-1], True)
                rows += [(feed, part, int(e), int(t)) for e, t in zip(first[differs], end[differs], strict=True)]
            yield pd.DataFrame(rows, columns=["feed_id", "part", "emits_first", "end"])

    return run


def _chained(interval_us: int):
    """The last emission before each part; rows come feed by feed and in order of time."""

    def run(batches):
        feed = part = None
        last, open_part = LONG_AGO, False
        for batch in batches:
            rows = []
            for own, own_part, emits_first, end in batch.itertuples(index=False):
                if own != feed:
                    feed, part, last = own, None, LONG_AGO
                if own_part != part:
                    part, open_part = own_part, True
                    rows.append((feed, part, last))
                if open_part and emits_first >= last + interval_us:
                    last, open_part = end, False
            yield pd.DataFrame(rows, columns=["feed_id", "part", "before"])

    return run


def _spaced_events(interval_us: int):
    """The events of each part that are due, given the last emission before it."""

    def run(batches):
        for batch in batches:
            rows = []
            for feed, before, times, polls in zip(batch.feed_id, batch.before, batch.times, batch.polls, strict=True):
                at = np.searchsorted(times, before + interval_us)
                while at < len(times):
                    rows.append((feed, polls[at], times[at]))
                    at = np.searchsorted(times, times[at] + interval_us)
            yield pd.DataFrame(rows, columns=["feed_id", "poll_id", "t"])

    return run


def throttle_alerts(events: DataFrame, interval_seconds: float = 600) -> DataFrame:
    """Emit an event when at least ``interval`` has passed since the last emitted one.

    The interval restarts at each emission, not at each event, so each emission depends on the one before.  To work on a busy
    feed in many tasks, its time line is cut into parts.  Each part finds, in parallel, how it would end for every event that
    could emit first in it; these few rows are chained in order; then the parts emit in parallel.  Of events at the same time
    the lowest poll counts.  Events without a time are emitted.
    """
    interval_us = int(round(interval_seconds * 1_000_000))
    events = events.select("feed_id", "poll_id", "polled_at")
    if interval_us <= 0:
        return events.filter(F.lit(False))  # interval 0 emits nothing
    timed = events.filter(F.col("polled_at").isNotNull()).groupBy("feed_id", F.unix_micros("polled_at").alias("t"))
    moments = timed.agg(F.min("poll_id").alias("poll_id"))
    part = F.floor(F.col("t") / F.lit(interval_us * INTERVALS_PER_PART)).alias("part")
    parts = moments.groupBy("feed_id", part).agg(F.array_sort(F.collect_list(F.struct("t", "poll_id"))).alias("e")).select(
        "feed_id", "part", F.col("e.t").alias("times"), F.col("e.poll_id").alias("polls")
    )
    ends = parts.select("feed_id", "part", "times").mapInPandas(
        _part_ends(interval_us), "feed_id bigint, part bigint, emits_first bigint, end bigint"
    )
    in_order = ends.repartition("feed_id").sortWithinPartitions("feed_id", "part", "emits_first")
    before = in_order.mapInPandas(_chained(interval_us), "feed_id bigint, part bigint, before bigint")
    due = parts.join(before, ["feed_id", "part"]).mapInPandas(
        _spaced_events(interval_us), "feed_id bigint, poll_id bigint, t bigint"
    )
    emitted = due.select("feed_id", "poll_id", F.timestamp_micros("t").alias("polled_at"))
    return emitted.unionByName(events.filter(F.col("polled_at").isNull()))


def poll_gaps(polls: DataFrame, threshold_seconds: int = 6 * 3600) -> DataFrame:
    """Consecutive complete polls of a feed further apart than the threshold."""
    s = poll_sequence(polls).filter(F.col("next_poll_id").isNotNull())
    diff_us = F.unix_micros("next_polled_at") - F.unix_micros("polled_at")
    return s.filter(diff_us > F.lit(int(threshold_seconds) * 1_000_000)).select(
        "feed_id",
        F.col("poll_id").alias("from_poll_id"),
        F.col("next_poll_id").alias("to_poll_id"),
        F.col("polled_at").alias("from_at"),
        F.col("next_polled_at").alias("to_at"),
        F.floor(diff_us / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
    )


def late_polls(polls: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Polls that arrived after some later-polled poll of the same feed had arrived.

    A running minimum of received_at over later-polled polls finds the late
    ones without pairing polls.  Their overtakers were all polled inside the
    late poll's own delivery delay, so counting them is a band join on time
    buckets that only spans that delay.
    """
    m = complete_polls(polls).select("feed_id", "poll_id", "polled_at", "received_at")
    p_us, r_us = F.unix_micros("polled_at"), F.unix_micros("received_at")
    later = Window.partitionBy("feed_id").orderBy(F.unix_micros("polled_at").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    flagged = m.withColumn("min_later_received", F.min(r_us).over(later))
    late = flagged.filter(F.col("min_later_received") < r_us).select("feed_id", "poll_id", "polled_at", "received_at")
    b = int(bucket_seconds) * 1_000_000
    probe = late.select(
        "feed_id",
        F.col("poll_id").alias("late_id"),
        F.unix_micros("polled_at").alias("lp"),
        F.unix_micros("received_at").alias("lr"),
        F.explode(F.sequence(F.floor(p_us / b), F.floor(r_us / b))).alias("bucket"),
    )
    others = m.select(
        "feed_id",
        F.col("poll_id").alias("other_id"),
        F.unix_micros("polled_at").alias("op"),
        F.unix_micros("received_at").alias("orc"),
        F.floor(F.unix_micros("polled_at") / b).alias("bucket"),
    )
    counts = (
        probe.join(others, ["feed_id", "bucket"])
        .filter((F.col("op") > F.col("lp")) & (F.col("orc") < F.col("lr")) & (F.col("other_id") != F.col("late_id")))
        .groupBy("late_id")
        .agg(F.countDistinct("other_id").alias("overtaken_by"))
    )
    return late.join(counts.withColumnRenamed("late_id", "poll_id"), "poll_id").select(
        "feed_id", "poll_id", "polled_at", "received_at", F.col("overtaken_by").cast("bigint")
    )


def stale_feeds(polls: DataFrame, bindings: DataFrame, as_of: str = "2026-05-01 00:00:00", max_age_days: float = 3) -> DataFrame:
    """Bound feeds whose latest complete poll is older than as_of - max_age, or absent."""
    cutoff = dt.datetime.fromisoformat(as_of) - dt.timedelta(days=max_age_days)
    latest = complete_polls(polls).groupBy("feed_id").agg(F.max("polled_at").alias("last_polled_at"))
    out = bindings.select("feed_id").join(latest, "feed_id", "left")
    return out.filter(
        F.col("last_polled_at").isNull() | (F.col("last_polled_at") < F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"))
    ).select("feed_id", "last_polled_at", F.col("last_polled_at").isNull().alias("never_polled"))


def delivery_outcomes(send_log: DataFrame) -> DataFrame:
    """Per (poll_id, row_key): attempts, delivered, first/last attempt, last error."""
    log = send_log.dropDuplicates()
    last_key = F.struct(
        (-F.col("attempt")).alias("a"),
        (-F.unix_micros("attempted_at")).alias("t"),
        F.col("error").isNull().alias("no_error"),
        F.col("error").alias("error"),
    )
    agg = log.groupBy("poll_id", "row_key").agg(
        F.min("feed_id").alias("feed_id"),
        F.countDistinct("attempt").alias("attempts"),
        F.max(F.coalesce("ok", F.lit(False))).alias("delivered"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.min(last_key).alias("last"),
    )
    return agg.select(
        "poll_id",
        "row_key",
        "feed_id",
        F.col("attempts").cast("bigint"),
        "delivered",
        "first_attempt_at",
        "last_attempt_at",
        F.when(~F.col("delivered"), F.col("last.error")).alias("last_error"),
    )


def pending_notices(outbox: DataFrame, send_log: DataFrame) -> DataFrame:
    """Outbox notices without a successful delivery, with attempts and last error."""
    outcomes = delivery_outcomes(send_log)
    j = outbox.join(outcomes.drop("feed_id"), ["poll_id", "row_key"], "left")
    return j.filter(~F.coalesce("delivered", F.lit(False))).select(
        "feed_id",
        "poll_id",
        "row_key",
        "notice_id",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_error",
    )


def notice_latency(decisions: DataFrame, send_log: DataFrame) -> DataFrame:
    """Per delivery run of a row's command: when it was first decided and when it got through.

    ``decisions`` are replayed decisions with real outcomes (feed_id, poll_id,
    poll_rank, polled_at, row_key, signature and ``act`` of 'sent' or
    'send_failed').  A run starts at a send and continues while the previous
    poll of the feed failed to send the same command for the same row; it ends
    at its first 'sent' (or is still open).  The window is per (feed, row):
    that row's sends only.
    """
    w = Window.partitionBy("feed_id", "row_key").orderBy("poll_rank")
    sends = decisions.filter(F.col("act").isin("sent", "send_failed"))
    cont = (
        (F.lag("act").over(w) == "send_failed")
        & (F.lag("signature").over(w) == F.col("signature"))
        & (F.lag("poll_rank").over(w) == F.col("poll_rank") - 1)
    )
    runs = sends.withColumn("_start", F.when(F.coalesce(cont, F.lit(False)), 0).otherwise(1)).withColumn(
        "run", F.sum("_start").over(w)
    )
    per_run = runs.groupBy("feed_id", "row_key", "run").agg(
        F.min(F.struct("poll_rank", "poll_id", "polled_at", "signature")).alias("first"),
        F.min(F.when(F.col("act") == "sent", F.struct("poll_rank", "poll_id"))).alias("done"),
        F.count(F.lit(1)).alias("polls_tried"),
    )
    delivered = (
        send_log.filter(F.coalesce("ok", F.lit(False)))
        .groupBy("poll_id", "row_key")
        .agg(F.min("attempted_at").alias("delivered_at"))
    )
    out = per_run.select(
        "feed_id",
        "row_key",
        F.col("first.signature").alias("signature"),
        F.col("first.poll_id").alias("first_poll_id"),
        F.col("done.poll_id").alias("delivered_poll_id"),
        F.col("first.polled_at").alias("detected_at"),
        F.col("polls_tried").cast("bigint").alias("polls_tried"),
    ).join(
        delivered.withColumnRenamed("poll_id", "delivered_poll_id"), ["delivered_poll_id", "row_key"], "left"
    )
    latency = F.when(
        F.col("delivered_at").isNotNull(),
        (F.unix_micros("delivered_at") - F.unix_micros("detected_at")) / F.lit(1_000_000.0),
    )
    return out.select(
        "feed_id", "row_key", "signature", "first_poll_id", "delivered_poll_id", "polls_tried",
        "detected_at", "delivered_at", latency.alias("latency_seconds"),
    )


def command_churn(
    rows: DataFrame, sequence: DataFrame, min_changes: int = 3, tz: str = "Europe/Moscow"
) -> DataFrame:
    """Rows whose command changed at least ``min_changes`` times within one local day.

    A change is a complete poll (after the feed's first) whose signature for the
    row differs from the row's signature in the feed's previous complete poll,
    a missing or blank row counting as the empty command.  Each poll's rows are
    compared with the previous poll's rows re-keyed onto the next poll: one
    full outer join on (feed, poll, row), no window over a feed's history.
    """
    from .retention import local_day

    seq = sequence.select("feed_id", "poll_id", "polled_at", "poll_rank", "next_poll_id")
    cur = rows.select("feed_id", "poll_id", "row_key", F.col("signature").alias("now"))
    prev = (
        rows.select("feed_id", "poll_id", "row_key", F.col("signature").alias("before"))
        .join(seq.select("feed_id", "poll_id", "next_poll_id"), ["feed_id", "poll_id"])
        .filter(F.col("next_poll_id").isNotNull())
        .select("feed_id", F.col("next_poll_id").alias("poll_id"), "row_key", "before")
    )
    pairs = cur.join(prev, ["feed_id", "poll_id", "row_key"], "full").join(
        seq.filter(F.col("poll_rank") > 1).select("feed_id", "poll_id", "polled_at"), ["feed_id", "poll_id"]
    )
    changes = pairs.filter(F.coalesce("now", F.lit("")) != F.coalesce("before", F.lit("")))
    return (
        changes.withColumn("day", local_day(F.unix_millis("polled_at"), tz))
        .groupBy("feed_id", "row_key", "day")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_distinct(F.coalesce("now", F.lit(""))).alias("distinct_commands"),
        )
        .filter(F.col("changes") >= int(min_changes))
        .select("feed_id", "row_key", "day", F.col("changes").cast("bigint"), F.col("distinct_commands").cast("bigint"))
    )
