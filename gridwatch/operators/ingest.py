"""Ingest: polls, tab selection, grid cleaning and grid-to-record shaping.

A poll is a full snapshot of one workbook.  Its tabs are chosen per feed by the
binding's selector (tab id, else tab title, else one tab per calendar month),
row 1 of each chosen tab becomes the header, and every non-blank data row
becomes a record keyed by ``title:row``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean, has_content, strip_ws, title_key
from ..session import materialize
from ..sources.tables import Inputs

POLL_KEY = ["feed_id", "poll_id"]
TAB_KEY = ["poll_id", "sheet_id"]
GRID_KEY = ["poll_id", "sheet_id", "row_number"]

#: Tables of up to this many short rows are sent to every task, so that the grid need not be shuffled to meet them.
MOST_SENT = 1 << 20


# ---------------------------------------------------------------- polls


def complete_polls(polls: DataFrame) -> DataFrame:
    """Manifest rows, each poll once (repeated manifest rows are exact copies)."""
    return polls.dropDuplicates(["poll_id"])


def poll_sequence(polls: DataFrame) -> DataFrame:
    """Complete polls numbered per feed in (polled_at, poll_id) order.

    Adds ``poll_rank`` (1 = first), ``prev_poll_id``, ``prev_polled_at``,
    ``next_poll_id`` and ``next_polled_at``.  The window runs over the manifest,
    one row per poll, never over grid rows.
    """
    w = Window.partitionBy("feed_id").orderBy("polled_at", "poll_id")
    return (
        complete_polls(polls)
        .withColumn("poll_rank", F.row_number().over(w).cast("bigint"))
        .withColumn("prev_poll_id", F.lag("poll_id").over(w))
        .withColumn("prev_polled_at", F.lag("polled_at").over(w))
        .withColumn("next_poll_id", F.lead("poll_id").over(w))
        .withColumn("next_polled_at", F.lead("polled_at").over(w))
    )


def first_polls(polls: DataFrame) -> DataFrame:
    """Each feed's first complete poll: earliest polled_at, ties lowest poll_id."""
    return poll_sequence(polls).filter(F.col("poll_rank") == 1)


def latest_polls(polls: DataFrame) -> DataFrame:
    """Each feed's latest complete poll: greatest polled_at, ties highest poll_id."""
    return poll_sequence(polls).filter(F.col("next_poll_id").isNull())


def distinct_grid(cells: DataFrame) -> DataFrame:
    """Grid rows once each; rows equal on (poll_id, sheet_id, row_number) are copies."""
    return cells.dropDuplicates(GRID_KEY)


def distinct_wide_grid(cells: DataFrame) -> DataFrame:
    """``distinct_grid`` for a whole grid with its cells: only rows that have copies are shuffled.

    The keys are counted first, by a hash of 8 bytes.  Rows that share a hash without being copies are compared by their
    keys with the copies, so they all stay.
    """
    hashed = cells.withColumn("_hash", F.xxhash64(*GRID_KEY))
    repeated = materialize(hashed.groupBy("_hash").count().filter("count > 1").select("_hash"), "repeated-rows")
    if repeated.count() > MOST_SENT:
        return distinct_grid(cells)
    repeated = F.broadcast(repeated)
    copies = materialize(distinct_grid(hashed.join(repeated, "_hash", "left_semi")), "copied-rows")
    return hashed.join(repeated, "_hash", "left_anti").unionByName(copies).drop("_hash")


def with_tab_columns(cells: DataFrame, tabs: DataFrame) -> DataFrame:
    """The grid rows of ``tabs`` (poll_id, sheet_id and perhaps feed_id, each once), with the other columns of their tab.

    This is an inner join that leaves grid rows where they were read.  Most tabs keep their title and headers from poll to
    poll, so each series of polls over which a tab's columns stay the same becomes one row, and each different list of headers
    is kept once, since a workbook's tabs mostly share it.  Both tables are sent to every task; if one is too long for that,
    the grid is shuffled to its tabs.
    """
    key = [c for c in ("feed_id", *TAB_KEY) if c in tabs.columns]
    own = [c for c in tabs.columns if c not in key]
    lists = [c for c, kind in tabs.dtypes if kind.startswith("array")]
    coded, kinds, list_items = tabs, None, 0
    if lists:
        whole = tabs.withColumn("_lists", F.struct(*lists)).drop(*lists)
        kinds = whole.select("_lists").distinct().withColumn("_kind", F.monotonically_increasing_id())
        kinds = materialize(kinds, "tab-kinds")
        coded = whole.join(kinds, "_lists").drop("_lists")
        list_items = kinds.agg(*(F.sum(F.size(f"_lists.{c}")) for c in lists)).first()
        list_items = sum(n or 0 for n in list_items)
    coded = coded.select(*key, F.struct(*(c for c in coded.columns if c not in key)).alias("_tab"))
    seen = cells.select("feed_id", *TAB_KEY).distinct().join(coded, key, "left")
    in_order = Window.partitionBy("feed_id", "sheet_id").orderBy("poll_id")
    changes = ~F.col("_tab").eqNullSafe(F.lag("_tab").over(in_order))
    series = (
        seen.withColumn("_changes", changes.cast("int"))
        .withColumn("_series", F.sum("_changes").over(in_order))
        .filter(F.col("_tab").isNotNull())
        .groupBy(F.col("feed_id").alias("_feed"), F.col("sheet_id").alias("_sheet"), "_series", "_tab")
        .agg(F.min("poll_id").alias("_first"), F.max("poll_id").alias("_last"))
        .withColumn("_hash", F.xxhash64("_feed", "_sheet"))  # a table with one number as its key takes the least memory
        .drop("_series")
    )
    series = materialize(series, "tab-series")
    if series.count() > MOST_SENT or list_items > 4 * MOST_SENT:
        return cells.join(tabs, key).select(*cells.columns, *own)
    within = (
        (F.xxhash64("feed_id", "sheet_id") == F.col("_hash"))
        & (F.struct("feed_id", "sheet_id") == F.struct("_feed", "_sheet"))
        & F.col("poll_id").between(F.col("_first"), F.col("_last"))
    )
    found = cells.join(F.broadcast(series), within)
    if kinds is not None:
        found = found.withColumn("_kind", F.col("_tab._kind")).join(F.broadcast(kinds), "_kind")
    return found.select(*cells.columns, *(F.col(f"_lists.{c}" if c in lists else f"_tab.{c}") for c in own))


def poll_manifest_check(polls: DataFrame, tabs: DataFrame, cells: DataFrame) -> DataFrame:
    """Classify every poll seen anywhere as complete, empty or incomplete."""
    manifest = polls.groupBy("poll_id").agg(
        F.first("feed_id", ignorenulls=True).alias("m_feed"), F.count(F.lit(1)).alias("manifest_rows")
    )
    tab_counts = tabs.groupBy("poll_id").agg(
        F.first("feed_id", ignorenulls=True).alias("t_feed"), F.countDistinct("sheet_id").alias("tabs")
    )
    data = (
        distinct_grid(cells.select("poll_id", "feed_id", "sheet_id", "row_number"))
        .groupBy("poll_id")
        .agg(
            F.first("feed_id", ignorenulls=True).alias("c_feed"),
            F.count_if(F.col("row_number") >= 2).alias("data_rows"),
        )
    )
    out = manifest.join(tab_counts, "poll_id", "full").join(data, "poll_id", "full")
    manifest_rows = F.coalesce("manifest_rows", F.lit(0)).cast("bigint")
    data_rows = F.coalesce("data_rows", F.lit(0)).cast("bigint")
    return out.select(
        "poll_id",
        F.coalesce("m_feed", "t_feed", "c_feed").alias("feed_id"),
        manifest_rows.alias("manifest_rows"),
        F.coalesce("tabs", F.lit(0)).cast("bigint").alias("tabs"),
        data_rows.alias("data_rows"),
        F.when(manifest_rows == 0, "incomplete").when(data_rows == 0, "empty").otherwise("complete").alias("status"),
    )


def write_incomplete_polls(check: DataFrame, path: str) -> None:
    """Quarantine the polls that have grid or tab data but no manifest row."""
    check.filter(F.col("status") == "incomplete").write.mode("errorifexists").parquet(path)


# ---------------------------------------------------------------- months and titles


def month_aliases(months: DataFrame) -> DataFrame:
    """One row per lower-cased month title: (title_key, month_no, short_name, kind).

    kind 0 is a full name, 1 a short name; a title that is both counts as full.
    """
    full = months.select(
        F.lower("full_name").alias("title_key"), "month_no", "short_name", F.lit(0).alias("kind")
    )
    short = months.select(
        F.lower("short_name").alias("title_key"), "month_no", "short_name", F.lit(1).alias("kind")
    )
    return (
        full.unionByName(short)
        .groupBy("title_key")
        .agg(F.min(F.struct("kind", "month_no", "short_name")).alias("m"))
        .select("title_key", "m.month_no", "m.short_name", "m.kind")
    )


def with_canonical_title(df: DataFrame, months: DataFrame, name_col: str = "sheet_name") -> DataFrame:
    """Add ``canonical_title`` and ``month_no`` for a tab-title column.

    A month title in either spelling (any case and spacing) maps to the month's
    short name; any other title keeps its case and inner spacing, stripped.
    """
    aliases = month_aliases(months).select("title_key", "month_no", "short_name")
    joined = df.withColumn("_tkey", title_key(name_col)).join(
        aliases.withColumnRenamed("title_key", "_tkey"), "_tkey", "left"
    )
    return joined.withColumn(
        "canonical_title", F.coalesce(F.col("short_name"), strip_ws(F.col(name_col)))
    ).drop("_tkey", "short_name")


def row_key(title: str = "canonical_title", row: str = "row_number") -> F.Column:
    return F.concat_ws(":", F.col(title), F.col(row).cast("string"))


def assign_row_keys(tabs: DataFrame, months: DataFrame) -> DataFrame:
    """Canonical title of every distinct (feed_id, sheet_name)."""
    names = tabs.select("feed_id", "sheet_name").distinct()
    return with_canonical_title(names, months).select(
        "feed_id", "sheet_name", "canonical_title", "month_no"
    )


# ---------------------------------------------------------------- tab selection


def _selector_mode(bindings: DataFrame) -> DataFrame:
    return bindings.select(
        "feed_id",
        F.col("sheet_id").alias("sel_sheet_id"),
        F.col("sheet_title").alias("sel_title"),
        F.when(F.col("sheet_id").isNotNull(), "id")
        .when(clean("sheet_title") != "", "title")
        .otherwise("month")
        .alias("mode"),
    )


def _polled_tabs(polls: DataFrame, tabs: DataFrame) -> DataFrame:
    return tabs.join(complete_polls(polls).select("poll_id"), "poll_id", "left_semi")


def select_named_sheet(polls: DataFrame, tabs: DataFrame, bindings: DataFrame) -> DataFrame:
    """Pick the selected tab of each complete poll of feeds with a selector.

    By id the tab with that sheet_id; by title the lowest-index tab whose
    cleaned, lower-cased title equals the selector's.  A miss gives a row with
    error ``sheet_not_found``.  The per-poll pick is a partial aggregate, so a
    workbook with many tabs never sorts in one task.
    """
    sel = _selector_mode(bindings).filter(F.col("mode") != "month")
    t = _polled_tabs(polls, tabs).join(sel, "feed_id")
    matched = F.when(F.col("mode") == "id", F.col("sheet_id") == F.col("sel_sheet_id")).otherwise(
        title_key("sheet_name") == title_key("sel_title")
    )
    picked = t.groupBy(*POLL_KEY).agg(
        F.min(F.when(matched, F.struct("sheet_index", "sheet_id", "sheet_name"))).alias("pick")
    )
    return picked.select(
        "feed_id",
        "poll_id",
        F.col("pick.sheet_id").alias("sheet_id"),
        F.col("pick.sheet_name").alias("sheet_name"),
        F.when(F.col("pick").isNull(), F.lit("sheet_not_found")).alias("error"),
    )


def failed_loads(polls: DataFrame, tabs: DataFrame, bindings: DataFrame) -> DataFrame:
    """Complete polls (feed_id, poll_id) of feeds with a selector that none of the poll's tabs matches."""
    selecting = _selector_mode(bindings).filter(F.col("mode") != "month").select("feed_id")
    found = select_named_sheet(polls, tabs, bindings).filter(F.col("error").isNull()).select(*POLL_KEY)
    return complete_polls(polls).select(*POLL_KEY).join(selecting, "feed_id", "left_semi").join(found, POLL_KEY, "left_anti")


def select_month_sheets(polls: DataFrame, tabs: DataFrame, bindings: DataFrame, months: DataFrame) -> DataFrame:
    """One tab per calendar month for feeds without a selector.

    Per month a full-name match beats a short one and, among equals, the
    highest sheet_index wins.  Chosen tabs are numbered in calendar order.  A
    poll with no month tab takes its lowest-index tab alone.
    """
    named = _selector_mode(bindings).filter(F.col("mode") != "month").select("feed_id")
    t = _polled_tabs(polls, tabs).join(named, "feed_id", "left_anti")
    aliases = month_aliases(months).drop("short_name")
    t = t.withColumn("title_key", title_key("sheet_name")).join(aliases, "title_key", "left")

    per_month = (
        t.filter(F.col("month_no").isNotNull())
        .groupBy("feed_id", "poll_id", "month_no")
        .agg(F.min(F.struct("kind", (-F.col("sheet_index")).alias("neg_index"), "sheet_id", "sheet_name")).alias("p"))
        .select("feed_id", "poll_id", "month_no", "p.sheet_id", "p.sheet_name")
    )
    order = Window.partitionBy(*POLL_KEY).orderBy("month_no")
    per_month = per_month.withColumn("sheet_order", (F.row_number().over(order) - 1).cast("bigint"))

    fallback = (
        t.groupBy(*POLL_KEY)
        .agg(
            F.min(F.struct("sheet_index", "sheet_id", "sheet_name")).alias("p"),
            F.max(F.col("month_no").isNotNull()).alias("has_month"),
        )
        .filter(~F.col("has_month"))
        .select(
            "feed_id",
            "poll_id",
            F.lit(None).cast("bigint").alias("month_no"),
            "p.sheet_id",
            "p.sheet_name",
            F.lit(0).cast("bigint").alias("sheet_order"),
        )
    )
    return per_month.unionByName(fallback).select(
        "feed_id", "poll_id", "sheet_order", "sheet_id", "sheet_name", "month_no"
    )


def selected_tabs(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Chosen tabs of every complete poll, and the polls whose selector missed.

    Returns ``(tabs, misses)``: tabs has feed_id, poll_id, sheet_id, sheet_name,
    sheet_order, canonical_title; misses has feed_id, poll_id, reason.
    """
    named = select_named_sheet(inputs.polls, inputs.tabs, inputs.bindings)
    hits = named.filter(F.col("error").isNull()).select(
        "feed_id", "poll_id", "sheet_id", "sheet_name", F.lit(0).cast("bigint").alias("sheet_order")
    )
    months = select_month_sheets(inputs.polls, inputs.tabs, inputs.bindings, inputs.months).select(
        "feed_id", "poll_id", "sheet_id", "sheet_name", "sheet_order"
    )
    chosen = with_canonical_title(hits.unionByName(months), inputs.months).drop("month_no")
    misses = named.filter(F.col("error").isNotNull()).select(
        "feed_id", "poll_id", F.col("error").alias("reason")
    )
    return chosen, misses


# ---------------------------------------------------------------- grids


def clean_table(cells: DataFrame) -> DataFrame:
    """Distinct grid rows with every cell cleaned; array length and order kept."""
    return distinct_wide_grid(cells).select(
        "poll_id", "feed_id", "sheet_id", "row_number", F.transform("cells", lambda c: clean(c)).alias("cells")
    )


def drop_blank_rows(cells: DataFrame) -> DataFrame:
    """Distinct grid rows minus data rows whose cells all clean to empty."""
    keep = (F.col("row_number") == 1) | F.exists("cells", lambda c: has_content(c))
    return distinct_wide_grid(cells).filter(keep).select("poll_id", "feed_id", "sheet_id", "row_number", "cells")


def header_positions(cells: DataFrame) -> DataFrame:
    """Per tab: the header row as (name, index) pairs that records use.

    Blank headers are dropped and, for a repeated header, only its rightmost
    position is kept, so map keys are unique by construction.
    """
    headers = distinct_grid(cells.filter(F.col("row_number") == 1)).select(
        *TAB_KEY, F.transform("cells", lambda c: clean(c)).alias("h")
    )
    pairs = F.transform("h", lambda name, i: F.struct(name.alias("name"), i.alias("idx")))
    n = F.size("h")
    keep = F.filter(
        pairs,
        lambda p: (p["name"] != "") & ((n - F.array_position(F.reverse("h"), p["name"])) == p["idx"]),
    )
    return headers.select(*TAB_KEY, keep.alias("header_pos"))


def _values_map(cells_col: str = "cells", pos_col: str = "header_pos") -> F.Column:
    entries = F.transform(
        pos_col, lambda p: F.struct(p["name"], clean(F.get(F.col(cells_col), p["idx"])))
    )
    return F.map_from_entries(entries)


def grid_to_records(cells: DataFrame, tabs: DataFrame | None = None) -> DataFrame:
    """Every non-blank data row as a map from clean header to clean cell.

    With ``tabs`` (feed_id, poll_id, sheet_id, ...), only the rows of these tabs, with the other columns of their tab.
    """
    headers = header_positions(cells)
    if tabs is not None:
        headers = tabs.join(headers, TAB_KEY)
    own = [c for c in headers.columns if c not in ("feed_id", *TAB_KEY, "header_pos")]
    data = distinct_wide_grid(with_tab_columns(cells.filter(F.col("row_number") >= 2), headers))
    return data.filter(F.exists("cells", lambda c: has_content(c))).select(
        "poll_id", "feed_id", "sheet_id", "row_number", *own, _values_map().alias("values")
    )


def duplicate_headers(cells: DataFrame) -> DataFrame:
    """Non-empty cleaned headers that occur more than once in a tab's header row."""
    headers = distinct_grid(cells.filter(F.col("row_number") == 1))
    return (
        headers.select("poll_id", "feed_id", "sheet_id", F.explode(F.transform("cells", lambda c: clean(c))).alias("header"))
        .filter(F.col("header") != "")
        .groupBy("poll_id", "feed_id", "sheet_id", "header")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def grid_quality(cells: DataFrame) -> DataFrame:
    """Per tab and poll: header width and counts of blank, ragged, null and repeated rows."""
    raw_counts = cells.groupBy(*TAB_KEY).agg(F.count(F.lit(1)).alias("raw_rows"))
    width = distinct_grid(cells.filter(F.col("row_number") == 1)).select(*TAB_KEY, F.size("cells").alias("hdr_width"))
    widths = raw_counts.select(*TAB_KEY).join(width, TAB_KEY, "left")
    stats = (
        distinct_wide_grid(with_tab_columns(cells, widths))
        .withColumn("hw", F.coalesce("hdr_width", F.lit(0)))
        .groupBy(*TAB_KEY)
        .agg(
            F.first("feed_id", ignorenulls=True).alias("feed_id"),
            F.max("hw").cast("bigint").alias("header_cells"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("row_number") >= 2).alias("data_rows"),
            F.count_if((F.col("row_number") >= 2) & ~F.exists("cells", lambda c: has_content(c))).alias("blank_rows"),
            F.count_if((F.col("row_number") >= 2) & (F.size("cells") < F.col("hw"))).alias("short_rows"),
            F.count_if((F.col("row_number") >= 2) & (F.size("cells") > F.col("hw"))).alias("long_rows"),
            F.sum(
                F.when(F.col("row_number") >= 2, F.size(F.filter("cells", lambda c: c.isNull()))).otherwise(0)
            ).alias("null_cells"),
        )
    )
    return stats.join(raw_counts, TAB_KEY).select(
        "poll_id",
        "feed_id",
        "sheet_id",
        "header_cells",
        "data_rows",
        "blank_rows",
        "short_rows",
        "long_rows",
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
        (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


# ---------------------------------------------------------------- records


@dataclass
class IngestResult:
    records: DataFrame
    quarantine: DataFrame


RECORD_COLUMNS = ["feed_id", "poll_id", "sheet_id", "sheet_name", "sheet_order", "row_number", "row_key", "values"]


def scan_sheets(inputs: Inputs) -> DataFrame:
    """Every distinct grid row of each chosen tab, cells untouched."""
    chosen, _ = selected_tabs(inputs)
    tabs = chosen.select("feed_id", *TAB_KEY, "sheet_name", "sheet_order")
    return distinct_wide_grid(with_tab_columns(inputs.cells, tabs)).select("feed_id", "poll_id", "sheet_id", "sheet_name", "sheet_order", "row_number", "cells")


def ingest_polls(inputs: Inputs) -> IngestResult:
    """Clean keyed records of the chosen tabs of every complete poll.

    Quarantine holds polls whose selector matched no tab and grid data of
    polls missing from the manifest, each with a reason.
    """
    chosen, misses = selected_tabs(inputs)
    records = grid_to_records(inputs.cells, chosen).withColumn("row_key", row_key()).select(*RECORD_COLUMNS)
    orphans = (
        inputs.cells.select("feed_id", "poll_id")
        .join(complete_polls(inputs.polls).select("poll_id"), "poll_id", "left_anti")
        .distinct()
        .withColumn("reason", F.lit("no_manifest"))
    )
    quarantine = misses.unionByName(orphans.select("feed_id", "poll_id", "reason"))
    return IngestResult(records, quarantine)


def write_records(result: IngestResult, records_path: str, quarantine_path: str) -> None:
    """Write the records table partitioned by feed, and the quarantine table.

    Records are shuffled to their feeds, to write few files per feed.  Most rows of a workbook stay the same from poll to poll,
    so they are put in an order first that has a row's records side by side, and take little room in the shuffle files.
    """
    in_order = result.records.sortWithinPartitions("feed_id", "sheet_id", "row_number", "poll_id")
    in_order = materialize(in_order, "records")  # without this, Spark leaves out an order that a shuffle follows
    by_feed = in_order.hint("rebalance", F.col("feed_id"))  # a large feed gets several tasks
    by_feed.write.mode("errorifexists").partitionBy("feed_id").parquet(records_path)
    result.quarantine.write.mode("errorifexists").parquet(quarantine_path)
