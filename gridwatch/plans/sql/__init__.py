"""SQL statements that state what the reports return, over views named after the input tables.

Each ``<report>.sql`` file, named for the report in ``plans.reports`` it
states, holds what follows the shared common table
expressions in ``common.sql``; together they form one DuckDB statement that
states what the report returns.  Tests run them and compare with the Spark
jobs.  Three shorthands are expanded when the text is loaded, because they
recur in nearly every statement:

- ``CLEAN(x)``: null to "", whitespace runs to one space, trimmed;
- ``STRIP(x)``: leading and trailing whitespace removed;
- ``NFKC(x)``: the NFKC forms of the compatibility characters these tables
  carry (full-width ASCII, the fi and fl ligatures and the numero sign).
"""

from __future__ import annotations

from importlib import resources

WS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]"

FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
ASCII_FORMS = "".join(chr(c) for c in range(0x21, 0x7F))


def _clean(arg: str) -> str:
    return f"trim(regexp_replace(coalesce({arg}, ''), '{WS}+', ' ', 'g'))"


def _strip(arg: str) -> str:
    return f"regexp_replace({arg}, '^{WS}+|{WS}+$', '', 'g')"


def _nfkc(arg: str) -> str:
    inner = f"replace(replace(replace({arg}, 'ﬁ', 'fi'), 'ﬂ', 'fl'), '№', 'No')"
    target = ASCII_FORMS.replace("'", "''")
    return f"translate({inner}, '{FULL_WIDTH}', '{target}')"


SHORTHANDS = {"CLEAN(": _clean, "STRIP(": _strip, "NFKC(": _nfkc}


def expand(text: str) -> str:
    """Replace each shorthand call by its SQL expression (innermost arguments first)."""
    while True:
        hits = [(text.find(k), k) for k in SHORTHANDS if text.find(k) >= 0]
        if not hits:
            return text
        start, key = min(hits)
        depth, i = 1, start + len(key)
        while depth:
            depth += {"(": 1, ")": -1}.get(text[i], 0)
            i += 1
        arg = expand(text[start + len(key) : i - 1])
        text = text[:start] + SHORTHANDS[key](arg) + text[i:]


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """Report name to a complete DuckDB statement, for every report with SQL."""
    common = _read("common.sql").strip()
    out: dict[str, str] = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql") and entry.name != "common.sql":
            body = entry.read_text(encoding="utf-8").strip()
            out[entry.name[:-4]] = expand(f"WITH\n{common}\n{body}")
    return out
