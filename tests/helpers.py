"""Small DataFrames built inside tests: polls, bindings, grids and chat messages."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict

from pyspark.sql import SparkSession

from gridwatch.functions.presets import ChangePolicy

from gridwatch.functions.text import py_clean
from gridwatch.sources.tables import SCHEMAS

BASE_TIME = dt.datetime(2026, 3, 2, 9, 0, 0)

# Russian month titles, January to December, as (full name, short name).
MONTHS = [
    ("Январь", "Янв"), ("Февраль", "Февр"), ("Март", "Март"), ("Апрель", "Апр"),
    ("Май", "Май"), ("Июнь", "Июнь"), ("Июль", "Июль"), ("Август", "Авг"),
    ("Сентябрь", "Сент"), ("Октябрь", "Окт"), ("Ноябрь", "Нояб"), ("Декабрь", "Дек"),
]

SIGNED_SCHEMA = (
    "feed_id bigint, poll_id bigint, sheet_id bigint, sheet_name string, sheet_order bigint, "
    "row_number bigint, row_key string, command string"
)


def months(spark: SparkSession):
    rows = [(i + 1, full, short) for i, (full, short) in enumerate(MONTHS)]
    return spark.createDataFrame(rows, SCHEMAS["month_titles"])


def polls(spark: SparkSession, ids: list[int], feed_id: int = 1, source: str | None = "book-1"):
    rows = [
        (p, feed_id, source, BASE_TIME + dt.timedelta(minutes=p), BASE_TIME + dt.timedelta(minutes=p, seconds=5))
        for p in ids
    ]
    return spark.createDataFrame(rows, SCHEMAS["sheet_polls"])


def bindings(spark: SparkSession, initialized: bool, feed_id: int = 1, source: str | None = "book-1",
             sheet_id: int | None = None, sheet_title: str | None = None, canonical: bool = True):
    rows = [(feed_id, source, initialized, canonical, sheet_id, sheet_title, -100, BASE_TIME)]
    return spark.createDataFrame(rows, SCHEMAS["feed_bindings"])


def state(spark: SparkSession, entries: dict[str, str], feed_id: int = 1):
    rows = []
    for key, command in entries.items():
        title, number = key.rsplit(":", 1)
        rows.append((feed_id, key, title, int(number), command, 0, BASE_TIME))
    return spark.createDataFrame(rows, SCHEMAS["watch_state"])


def actionable(spark: SparkSession, per_poll: list[dict[str, str]], feed_id: int = 1):
    """Actionable rows of consecutive polls 1..n; a blank command is left out, as ingest does."""
    rows = []
    for poll_id, cmds in enumerate(per_poll, start=1):
        for key, command in cmds.items():
            cleaned = py_clean(command)
            if not cleaned:
                continue
            title, number = key.rsplit(":", 1)
            rows.append((feed_id, poll_id, 0, title, 0, int(number), key, cleaned))
    return spark.createDataFrame(rows, SIGNED_SCHEMA)


def send_log(spark: SparkSession, failures: list[tuple[int, str]], feed_id: int = 1):
    """Two failed attempts for each (poll_id, row_key)."""
    rows = []
    for poll_id, key in failures:
        for attempt in (1, 2):
            rows.append((poll_id, feed_id, key, attempt, False, "timeout", BASE_TIME + dt.timedelta(minutes=poll_id)))
    return spark.createDataFrame(rows, SCHEMAS["send_log"])


def nfkc(s):
    return unicodedata.normalize("NFKC", s)


def simulate(steps, rows, start, failed, policy=ChangePolicy()):
    """The decision table applied poll after poll, one feed at a time."""
    by_step = defaultdict(list)
    for r in rows:
        by_step[(r.feed_id, r.poll_id)].append(r)
    out = {}
    per_feed = defaultdict(list)
    for s in steps:
        per_feed[s.feed_id].append(s)
    for feed, feed_steps in per_feed.items():
        stored = None
        for s in sorted(feed_steps, key=lambda s: s.poll_rank):
            if s.rebind:
                prev = {}
            elif s.poll_rank == 1:
                prev = dict(start.get(feed, {}))
            else:
                prev = stored
            mine = by_step[(feed, s.poll_id)]
            missing = {r.row_key for r in mine if prev.get(r.row_key) in (None, "")}
            anomalies = len(missing) if s.initialized else 0
            gate = s.initialized and policy.catchup_threshold > 0 and anomalies > policy.catchup_threshold
            gate = gate and not policy.every_poll
            stored = {}
            for r in mine:
                before = prev.get(r.row_key)
                same = before is not None and r.signature in (before, nfkc(py_clean(before)))
                if not s.initialized and not policy.bootstrap_send:
                    action = "bootstrap"
                elif same and not policy.every_poll:
                    action = "unchanged"
                elif gate and r.row_key in missing:
                    action = "catchup"
                else:
                    action = "send"
                if action == "send":
                    action = "send_failed" if (s.poll_id, r.row_key) in failed else "sent"
                stored[r.row_key] = (before or "") if action == "send_failed" else r.signature
                out[(feed, s.poll_id, r.row_key)] = action
    return out


def failed_pairs(send_log_rows):
    ok = defaultdict(bool)
    for r in send_log_rows:
        ok[(r.poll_id, r.row_key)] |= bool(r.ok)
    return {k for k, v in ok.items() if not v}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
