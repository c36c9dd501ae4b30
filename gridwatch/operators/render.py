"""Routing and rendering: rule-routed HTML notices for changed rows.

Templates and rules are data (see ``functions.presets``) compiled into one
CASE expression per output column, so rendering runs inside whole-stage code
generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import presets as P
from ..functions.text import compact_key, html_escape, lookup_key


def route_template(command: Column | str) -> Column:
    """Template name for a cleaned command text, first matching rule wins."""
    c = F.col(command) if isinstance(command, str) else command
    folded = F.lower(c)
    compact = compact_key(c)
    has_upd = F.lit(False)
    for word in P.UPD_WORDS:
        has_upd = has_upd | folded.contains(word)
    return (
        F.when(compact.endswith(P.UPD_TO_INVOICE_SUFFIX), "upd_to_invoice")
        .when(compact.startswith(P.IP_PREFIX) & ~has_upd, "ip_seven")
        .when(has_upd & compact.contains(P.INVOICE_WORD) & compact.contains(P.CYRILLIC_UPD), "full_eight")
        .when(has_upd, "legacy_upd")
        .otherwise("default")
    )


def field_value(aliases: tuple[str, ...], values: str = "values") -> Column:
    """First non-empty value among the header aliases, else ""."""
    picks = [F.nullif(F.try_element_at(values, F.lit(a)), F.lit("")) for a in aliases]
    return F.coalesce(*picks, F.lit(""))


def harmonize_columns(records: DataFrame, fields=P.HARMONIZED_FIELDS) -> DataFrame:
    """One fixed set of business fields per record, from header aliases."""
    return records.select(
        "feed_id", "poll_id", "sheet_id", "row_number", *[field_value(a).alias(name) for name, a in fields]
    )


def _bold(text: Column) -> Column:
    return F.concat(F.lit("<b>"), html_escape(text), F.lit("</b>"))


def _template_text(t: P.Template, command: Column, brand: str) -> Column:
    lines: list[Column] = []
    if t.brand and brand.strip():
        lines.append(_bold(F.lit(brand.strip())))
    lines.append(_bold(command))
    for label, aliases in t.fields:
        v = field_value(aliases)
        lines.append(
            F.when(v != "", F.concat(F.lit("<b>"), html_escape(F.lit(label)), F.lit(": </b>"), html_escape(v)))
        )
    return F.concat_ws("\n", *lines)


def render_text(template: Column, command: Column, brand: str = "", templates=P.TEMPLATES) -> Column:
    """The HTML notice for a routed row; ``values`` must be in scope."""
    out = None
    for t in templates:
        text = _template_text(t, command, brand)
        out = F.when(template == t.name, text) if out is None else out.when(template == t.name, text)
    return out


def render_error(command: Column) -> Column:
    """Why a record cannot be rendered, or null; a blank command is the only cause."""
    return F.when(F.coalesce(command, F.lit("")) == "", F.lit("blank_command"))


def render_rows(rows: DataFrame, brand: str = "") -> DataFrame:
    """Add template, text and error to rows carrying command and values."""
    return (
        rows.withColumn("template", route_template("command"))
        .withColumn("error", render_error(F.col("command")))
        .withColumn("text", F.when(F.col("error").isNull(), render_text(F.col("template"), F.col("command"), brand)))
    )


def field_completeness(notices: DataFrame, templates=P.TEMPLATES) -> DataFrame:
    """Per feed, template and printed field, how many notices (template, values) lack the field, and their share."""
    printed = [(t.name, label, list(aliases)) for t in templates for label, aliases in t.fields]
    fields = notices.sparkSession.createDataFrame(printed, "template string, field string, aliases array<string>")
    found = F.exists("aliases", lambda alias: F.coalesce(F.try_element_at("values", alias), F.lit("")) != "")
    return (
        notices.select("feed_id", "template", "values")
        .join(F.broadcast(fields), "template")  # one row per printed field of the given templates
        .groupBy("feed_id", "template", "field")
        .agg(F.count(F.lit(1)).alias("notices"), F.count_if(~found).alias("missing"))
        .withColumn("share", F.col("missing") / F.col("notices"))
    )


def quarantine_records(records: DataFrame, watched_column: str) -> DataFrame:
    """Records of tabs carrying the watched column, flagged good or rejected."""
    has_col = F.map_contains_key("values", F.lit(watched_column))
    return records.filter(has_col).select(
        "feed_id",
        "poll_id",
        "row_key",
        render_error(F.col("values").getItem(watched_column)).alias("error"),
    )


def write_quarantine(flags: DataFrame, path: str) -> None:
    """Write the rejected records, with their reason, to a quarantine table."""
    flags.filter(F.col("error").isNotNull()).write.mode("errorifexists").parquet(path)


def delivery_order(rows: DataFrame) -> DataFrame:
    """Number notices per poll by (sheet_order, row_number): the delivery order."""
    w = Window.partitionBy("feed_id", "poll_id").orderBy("sheet_order", "row_number")
    return rows.withColumn("seq", F.row_number().over(w).cast("bigint"))


def notice_id(feed: str = "feed_id", poll: str = "poll_id", key: str = "row_key", sig: str = "signature") -> Column:
    """Deterministic notice id: the same notice gets the same id on every run."""
    parts = F.concat_ws("\u001f", F.col(feed).cast("string"), F.col(poll).cast("string"), F.col(key), F.col(sig))
    return F.substring(F.sha2(parts, 256), 1, 32)


def resolve_commands(commands: DataFrame, vocab: DataFrame) -> DataFrame:
    """Look each distinct command up in the vocabulary by its lookup key.

    The vocabulary is reduced to one label per key; adaptive execution chooses
    the join by the sizes it measures.
    """
    labels = (
        vocab.withColumn("lookup", lookup_key("label"))
        .groupBy("lookup")
        .agg(F.min(F.struct("label_id", "label")).alias("v"))
        .select("lookup", "v.label_id", "v.label")
    )
    distinct = commands.select("command").distinct().withColumn("lookup", lookup_key("command"))
    return distinct.join(labels, "lookup", "left").select(
        "command", "label_id", "label", F.coalesce("label", "command").alias("canonical")
    )
