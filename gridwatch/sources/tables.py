"""Fixed-schema readers for the watch tables.

Every job reads its inputs through ``Inputs`` so that schemas are declared,
never inferred, and Catalyst can push column pruning and filters into the
Parquet scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "sheet_polls": "poll_id bigint, feed_id bigint, source_id string, polled_at timestamp, received_at timestamp",
    "sheet_tabs": "poll_id bigint, feed_id bigint, sheet_id bigint, sheet_index bigint, sheet_name string",
    "sheet_cells": "poll_id bigint, feed_id bigint, sheet_id bigint, row_number bigint, cells array<string>",
    "feed_bindings": (
        "feed_id bigint, source_id string, initialized boolean, keys_canonical boolean, sheet_id bigint, "
        "sheet_title string, chat_id bigint, bound_at timestamp"
    ),
    "watch_state": (
        "feed_id bigint, row_key string, sheet_name string, row_number bigint, command string, "
        "sheet_order bigint, last_seen_at timestamp"
    ),
    "send_log": (
        "poll_id bigint, feed_id bigint, row_key string, attempt int, ok boolean, error string, "
        "attempted_at timestamp"
    ),
    "chat_messages": (
        "chat_id bigint, seq bigint, ts_ms bigint, body struct<mid: string, text: string>, "
        "sender struct<user_id: bigint, is_bot: boolean>"
    ),
    "chat_posts": (
        "chat_id bigint, seq bigint, ts_ms bigint, body struct<mid: string, text: string>, "
        "sender struct<user_id: bigint, is_bot: boolean>"
    ),
    "send_receipts": "poll_id bigint, feed_id bigint, row_key string, attempt int, mid string",
    "command_vocab": "label_id bigint, label string",
    "month_titles": "month_no bigint, full_name string, short_name string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass
class Inputs:
    """The watch tables of one folder, read lazily with fixed schemas."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Inputs":
        """The same folder with one table replaced, e.g. the manifest rows of one micro-batch."""
        out = Inputs(self.spark, self.folder, dict(self._cache))
        out._cache[name] = df
        return out

    def with_polls(self, polls: DataFrame, since: int | None = None) -> "Inputs":
        """The same folder with these manifest rows alone.

        Tabs and grid are read only within the range of their poll ids, a filter that reaches the Parquet scan.  The range
        begins at the poll id ``since`` if that is lower.
        """
        least, most = polls.agg(F.min("poll_id"), F.max("poll_id")).first()
        if least is not None and since is not None:
            least = min(least, since)
        out = self.with_table("sheet_polls", polls)
        for name in ("sheet_tabs", "sheet_cells"):
            out._cache[name] = self.table(name).filter((F.col("poll_id") >= least) & (F.col("poll_id") <= most))
        return out

    @property
    def polls(self) -> DataFrame:
        return self.table("sheet_polls")

    @property
    def tabs(self) -> DataFrame:
        return self.table("sheet_tabs")

    @property
    def cells(self) -> DataFrame:
        return self.table("sheet_cells")

    @property
    def bindings(self) -> DataFrame:
        return self.table("feed_bindings")

    @property
    def state(self) -> DataFrame:
        return self.table("watch_state")

    @property
    def send_log(self) -> DataFrame:
        return self.table("send_log")

    @property
    def messages(self) -> DataFrame:
        return self.table("chat_messages")

    @property
    def vocab(self) -> DataFrame:
        return self.table("command_vocab")

    @property
    def months(self) -> DataFrame:
        return self.table("month_titles")
