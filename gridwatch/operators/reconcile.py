"""Reconciliation: which delivered notices were seen in their chat, and which of our messages have no notice."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .retention import attribute_messages

WINDOW_SECONDS = 120
NOTICE = ["poll_id", "row_key"]


def delivered_notices(send_log: DataFrame, bindings: DataFrame) -> DataFrame:
    """Notices with an accepted attempt: poll_id, row_key, the time of the first one, and the feed's chat."""
    sent = send_log.filter("ok").groupBy(*NOTICE).agg(F.min("attempted_at").alias("sent_at"), F.min("feed_id").alias("feed_id"))
    return sent.join(bindings.select("feed_id", "chat_id"), "feed_id", "left").drop("feed_id")


def posted_messages(messages: DataFrame) -> DataFrame:
    """Our messages (chat_id, seq, mid, ts_ms), each message id of a chat once, as first posted."""
    ours = messages.join(attribute_messages(messages).select("seq"), "seq", "left_semi")
    mid = F.col("body.mid")
    once = ours.groupBy("chat_id", mid.alias("mid"), F.when(mid.isNull(), F.col("seq")).alias("_own"))
    return once.agg(F.min(F.struct("ts_ms", "seq")).alias("_first")).select("chat_id", "_first.seq", "mid", "_first.ts_ms")


def match_by_id(notices: DataFrame, messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pairs (poll_id, row_key, seq) of notices and the messages that their receipts name.

    Notices choose in the order of sending.  A pair is settled once the message is the notice's first choice and no
    earlier notice wants it; settled ones leave, and the rest choose again.  Nearly all settle in the first round.
    """
    named = receipts.filter("mid is not null").select(*NOTICE, "mid").distinct()
    wanted = notices.join(named, NOTICE).join(messages, ["chat_id", "mid"]).select(
        F.struct("sent_at", *NOTICE).alias("notice"), F.struct("ts_ms", "seq").alias("message")
    )
    wanted, pairs = materialize(wanted, "wanted"), None
    while True:
        choice = wanted.groupBy("notice").agg(F.min("message").alias("message"))
        earliest = wanted.groupBy("message").agg(F.min("notice").alias("notice"))
        settled = materialize(choice.join(earliest, ["notice", "message"]), "settled")
        pairs = settled if pairs is None else pairs.unionByName(settled)
        wanted = wanted.join(settled, "notice", "left_anti").join(settled, "message", "left_anti")
        wanted = materialize(wanted, "wanted")
        if wanted.isEmpty():
            return pairs.select("notice.poll_id", "notice.row_key", "message.seq")


def _first_in_time(window_us: int):
    """Give each message of a segment, in time order, to the earliest notice still waiting."""

    def run(batches):
        import pandas as pd

        segment, waiting = None, deque()
        for pdf in batches:
            found = []
            for row in pdf.itertuples(index=False):
                if (row.chat_id, row.segment) != segment:
                    segment, waiting = (row.chat_id, row.segment), deque()
                if row.is_message:
                    while waiting and waiting[0][0] + window_us < row.at:
                        waiting.popleft()
                    if waiting:
                        found.append((*waiting.popleft()[1:], row.seq))
                else:
                    waiting.append((row.at, row.poll_id, row.row_key))
            yield pd.DataFrame(found, columns=[*NOTICE, "seq"])

    return run


def match_by_time(notices: DataFrame, messages: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Pairs (poll_id, row_key, seq): each notice takes the first free message of its chat within the window.

    All windows are equally long, so a message always goes to the notice that has waited longest, and one pass in time
    order finds every pair.  Where no notice is waiting a chat's time line is cut, so a busy chat spreads over tasks; a
    task holds only the notices that wait.
    """
    window_us = int(window_seconds * 1_000_000)
    cell = F.floor(F.col("at") / max(window_us, 1))  # a notice reaches into the next cell at most
    sent = notices.filter("chat_id is not null").select(
        "chat_id", F.unix_micros("sent_at").alias("at"), F.lit(False).alias("is_message"), *NOTICE,
        F.lit(0).cast("bigint").alias("seq"),
    ).withColumn("_cell", cell)
    posted = messages.select(
        "chat_id", (F.col("ts_ms") * 1000).alias("at"), F.lit(True).alias("is_message"),
        F.lit(0).cast("bigint").alias("poll_id"), F.lit("").alias("row_key"), "seq",
    ).withColumn("_cell", cell)
    by_time = Window.partitionBy("chat_id").orderBy("_cell")
    begins = F.coalesce(F.col("_cell") - F.lag("_cell").over(by_time) > 1, F.lit(True))
    cells = (
        sent.select("chat_id", "_cell").distinct()
        .withColumn("_begin", F.when(begins, F.col("_cell")))
        .withColumn("segment", F.last("_begin", ignorenulls=True).over(by_time))
        .select("chat_id", "segment", F.explode(F.array(F.col("_cell"), F.col("_cell") + 1)).alias("_cell"))
        .distinct()
    )
    events = sent.unionByName(posted).join(cells, ["chat_id", "_cell"]).drop("_cell").repartition("chat_id", "segment")
    ordered = events.sortWithinPartitions("chat_id", "segment", "at", "is_message", *NOTICE, "seq")
    return ordered.mapInPandas(_first_in_time(window_us), "poll_id bigint, row_key string, seq bigint")


def reconcile(
    notices: DataFrame, messages: DataFrame, receipts: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """One row per notice, 'seen' with its message or 'unseen', and one per message left over, 'no_notice'.

    Notices choose among the messages that their receipts name; those left over, among the free messages in time.
    """
    notices, messages = materialize(notices, "notices"), materialize(messages, "messages")
    named = match_by_id(notices, messages, receipts)
    rest = notices.join(named, NOTICE, "left_anti"), messages.join(named, "seq", "left_anti")
    pairs = materialize(named.unionByName(match_by_time(*rest, window_seconds)), "pairs")
    of_notices = notices.join(pairs, NOTICE, "left").join(messages.drop("chat_id"), "seq", "left").select(
        F.when(F.col("seq").isNull(), "unseen").otherwise("seen").alias("status"),
        "chat_id", *NOTICE, "sent_at", "seq", "mid", "ts_ms",
    )
    left = messages.join(pairs, "seq", "left_anti").withColumn("status", F.lit("no_notice"))
    return of_notices.unionByName(left, allowMissingColumns=True)
