"""Column expressions for the text rules every job shares.

All of them are built-in Spark expressions, so they stay in the JVM and inside
whole-stage code generation, except the NFKC signature, which Spark lacks and
which runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters Python's str.split() treats as whitespace: tab to carriage
# return, the four separators U+001C-U+001F, space, U+0085 and every Unicode
# space, line and paragraph separator (NBSP, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000).  Java's plain \s covers only six of them.
WS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]"
NON_WS = r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Null becomes "", each whitespace run becomes one space, then trim."""
    return F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit("")), WS + "+", " "))


def has_content(c: Column | str) -> Column:
    """True when clean(c) would be non-empty, without rewriting the string."""
    return F.coalesce(_col(c), F.lit("")).rlike(NON_WS)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace only; inner spacing and case stay."""
    return F.regexp_replace(_col(c), "^" + WS + "+|" + WS + "+$", "")


def title_key(c: Column | str) -> Column:
    """Match key of a tab title: cleaned and lower-cased."""
    return F.lower(clean(c))


def lookup_key(c: Column | str) -> Column:
    """Vocabulary key: cleaned, lower-cased, commas removed, spaces kept."""
    return F.translate(F.lower(clean(c)), ",", "")


def compact_key(c: Column | str) -> Column:
    """Routing key: lower-cased with spaces and commas removed."""
    return F.translate(F.lower(_col(c)), " ,", "")


def html_escape(c: Column | str) -> Column:
    """Escape & first, then < > " ' as named or numeric entities."""
    out = F.replace(_col(c), F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def py_clean(s: str | None) -> str:
    """Python twin of clean() for driver-side parameters and UDF bodies."""
    return " ".join((s or "").split())


def _nfkc(s: str) -> str:
    return unicodedata.normalize("NFKC", s)


def _map_unique(s: pd.Series, fn) -> pd.Series:
    # Commands repeat heavily, so normalise each distinct value once per batch.
    uniq = pd.unique(s.dropna())
    table = {v: fn(v) for v in uniq}
    return s.map(table)


SIGNATURE_TYPE = T.StructType(
    [T.StructField("signature", T.StringType()), T.StructField("resigned", T.StringType())]
)


@F.pandas_udf(SIGNATURE_TYPE)
def _signature_pair(s: pd.Series) -> pd.DataFrame:
    sig = _map_unique(s, _nfkc)
    resigned = _map_unique(sig, lambda v: _nfkc(py_clean(v)))
    return pd.DataFrame({"signature": sig, "resigned": resigned})


@F.pandas_udf(T.StringType())
def _nfkc_udf(s: pd.Series) -> pd.Series:
    return _map_unique(s, _nfkc)


def nfkc(c: Column | str) -> Column:
    """Unicode NFKC of a string column (pandas UDF)."""
    return _nfkc_udf(_col(c))


def signature_pair(c: Column | str) -> Column:
    """struct(signature = NFKC(c), resigned = NFKC(clean(NFKC(c)))).

    ``c`` must already be cleaned.  ``resigned`` is what a stored copy of the
    signature normalises to when it is compared again on the next poll.
    """
    return _signature_pair(_col(c))
