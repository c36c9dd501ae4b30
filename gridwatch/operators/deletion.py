"""Deleting our notices from chats through a caller-supplied deleter, and keeping the chat log in step.

Deletions need no order, so messages are spread over tasks by their own key and a busy chat is worked on by many of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.store import VersionedStore, path_exists
from .delivery import ReceiptLog
from .retention import DEFAULT_BOT, DEFAULT_TZ, author_tag, day_bounds_ms, purge_log

ANSWER_SCHEMA = "chat_id bigint, mid string, deleted boolean, error string"
MESSAGE_KEY = ["chat_id", "mid"]

#: Takes a message (chat_id, mid, seq, ts_ms, tag) and returns whether the chat deleted it.
Deleter = Callable[[dict], bool]


def notices_between(
    messages: DataFrame,
    posts: DataFrame,
    first_day: str = "2026-03-01",
    last_day: str = "2026-03-31",
    tz: str = DEFAULT_TZ,
    bot_id: int = DEFAULT_BOT,
    strict: bool = False,
) -> DataFrame:
    """Our notices in both parts of the log from ``first_day`` to ``last_day``, the latest copy of each message."""
    start, end = day_bounds_ms(first_day, tz)[0], day_bounds_ms(last_day, tz)[1]
    log = messages.withColumn("_main", F.lit(True)).unionByName(posts.withColumn("_main", F.lit(False)))
    ours = log.filter(F.col("body").isNotNull() & (F.col("ts_ms") >= start) & (F.col("ts_ms") < end)).select(
        "chat_id", F.col("body.mid").alias("mid"), "ts_ms", "seq", "_main", author_tag(bot_id, strict).alias("tag")
    )
    latest = F.max(F.struct("ts_ms", "seq", "_main", "tag")).alias("_last")
    return ours.filter(F.col("tag").isNotNull()).groupBy(*MESSAGE_KEY).agg(latest).select(
        *MESSAGE_KEY, "_last.seq", "_last.ts_ms", "_last.tag"
    )


def _asker(deleter: Deleter, log_folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log = ReceiptLog(log_folder)
        for batch in batches:
            answers = []
            for message in batch.to_dict("records"):
                receipt = message.pop("receipt")
                answered = log.find(receipt)
                if answered:
                    deleted, _, error = answered
                else:
                    try:
                        deleted = bool(deleter(message))
                        error = None if deleted else "refused"
                    except Exception as exc:  # one message that fails must not stop the others
                        deleted, error = False, f"{type(exc).__name__}: {exc}"
                    log.add(receipt, deleted, 1, error)
                answers.append((message["chat_id"], message["mid"], deleted, error))
            yield pd.DataFrame(answers, columns=["chat_id", "mid", "deleted", "error"])

    return run


def delete_messages(plan: DataFrame, deleter: Deleter | None, log_folder: str) -> DataFrame:
    """Hand every planned message to the deleter once, and return its answers.

    A message without an id cannot be named to the chat, so it counts as refused.  Without a deleter all others count as
    deleted.  Tasks log each answer in ``log_folder`` as it comes, so a retried task asks at most one message again.
    """
    nameless = F.col("mid").isNull()
    refused = plan.filter(nameless).select(*MESSAGE_KEY, F.lit(False).alias("deleted"), F.lit("no message id").alias("error"))
    named = plan.filter(~nameless)
    if deleter is None:
        answers = named.select(*MESSAGE_KEY, F.lit(True).alias("deleted"), F.lit(None).cast("string").alias("error"))
    else:
        receipt = F.sha2(F.concat_ws(":", "chat_id", "mid"), 256)
        spread = named.withColumn("receipt", receipt).repartition("receipt")
        answers = spread.mapInPandas(_asker(deleter, log_folder), ANSWER_SCHEMA)
    return answers.unionByName(refused)


def delete_notices(messages: DataFrame, posts: DataFrame, work: str, deleter: Deleter | None = None, **choice) -> DataFrame:
    """Delete the chosen notices and return each with the answer it got.

    ``choice`` is passed to ``notices_between``.  ``work``/receipts holds one row per message handed over, in this run or an
    earlier one.  ``work``/log gets a new version with ``chat_messages`` and ``chat_posts`` without any copy of a deleted
    message, and ``summary``: messages found and deleted per chat.
    """
    spark, receipts = messages.sparkSession, f"{work}/receipts"
    plan = materialize(notices_between(messages, posts, **choice), "deletion-plan")
    waiting = plan
    if path_exists(spark, receipts):
        known = spark.read.schema(ANSWER_SCHEMA).parquet(receipts)
        waiting = _with_answers(plan, known).filter(F.col("deleted").isNull()).select(plan.columns)
    delete_messages(waiting, deleter, f"{work}/answers").write.mode("append").parquet(receipts)
    answers = spark.read.schema(ANSWER_SCHEMA).parquet(receipts)
    result = _with_answers(plan, answers)
    gone = answers.filter("deleted")
    summary = result.groupBy("chat_id").agg(F.count(F.lit(1)).alias("found"), F.count_if("deleted").alias("deleted"))
    VersionedStore(spark, f"{work}/log").commit(
        {"chat_messages": purge_log(messages, gone), "chat_posts": purge_log(posts, gone), "summary": summary}
    )
    return result


def _with_answers(plan: DataFrame, answers: DataFrame) -> DataFrame:
    found = answers.select(F.col("chat_id").alias("_chat"), F.col("mid").alias("_mid"), "deleted")
    same = (F.col("chat_id") == F.col("_chat")) & F.col("mid").eqNullSafe(F.col("_mid"))
    return plan.join(found, same, "left").drop("_chat", "_mid")
