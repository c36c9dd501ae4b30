"""Grids to records, tab selection, routing, notice text, fingerprints, throttling and purge days."""

import datetime as dt
import hashlib
import random

import pytest
from helpers import BASE_TIME, bindings, months, physical, polls
from pyspark.sql import functions as F

from gridwatch.functions.presets import TEMPLATES
from gridwatch.operators import ingest as I
from gridwatch.operators import monitor as M
from gridwatch.operators import render as R
from gridwatch.sources.tables import SCHEMAS

WATCHED = "Бухгалтеру в чат"


def grid(spark, rows):
    data = [(1, 1, 7, n, cells) for n, cells in enumerate(rows, start=1)]
    return spark.createDataFrame(data, SCHEMAS["sheet_cells"])


def records_of(spark, rows):
    out = I.grid_to_records(grid(spark, rows)).collect()
    return {r.row_number: dict(r["values"]) for r in out}


# ---------------------------------------------------------------- grids


def test_header_row_becomes_keys(spark):
    got = records_of(spark, [["Дата", WATCHED], ["28.03.2026", "Альфа, Счет"]])
    assert got == {2: {"Дата": "28.03.2026", WATCHED: "Альфа, Счет"}}


def test_blank_rows_are_dropped_without_renumbering(spark):
    got = records_of(spark, [["A", "B"], ["1", "2"], ["", "   "], ["3", "4"]])
    assert sorted(got) == [2, 4]


def test_whitespace_is_collapsed_in_headers_and_cells(spark):
    got = records_of(spark, [["  a \n b  "], ["x\xa0y"]])
    assert got == {2: {"a b": "x y"}}


def test_rightmost_duplicate_header_wins_even_when_empty(spark):
    got = records_of(spark, [["A", "", "B", "A"], ["1", "2", "3"]])
    assert got == {2: {"A": "", "B": "3"}}
    dups = I.duplicate_headers(grid(spark, [["A", "", "B", "A"], ["1", "2", "3"]])).collect()
    assert [(r.header, r.occurrences) for r in dups] == [("A", 2)]


def test_cells_right_of_the_header_still_count_as_content(spark):
    assert records_of(spark, [["A"], ["", "x"]]) == {2: {"A": ""}}


def test_each_poll_is_read_under_its_own_header(spark):
    headers = {1: ["A", "B"], 2: ["A", "B"], 3: ["B", "A"], 5: ["A", "B"]}  # poll 4 has no header row
    rows = [(p, 1, 7, 1, cells) for p, cells in headers.items()] + [(p, 1, 7, 2, ["x", str(p)]) for p in range(1, 6)]
    rows += [(2, 2, 7, 9, ["y", "of another feed"])]  # feeds may share a tab id
    out = I.grid_to_records(spark.createDataFrame(rows + rows[-3:], SCHEMAS["sheet_cells"])).collect()
    assert sorted((r.feed_id, r.poll_id, r["values"]["A"], r["values"]["B"]) for r in out) == [
        (1, 1, "x", "1"), (1, 2, "x", "2"), (1, 3, "3", "x"), (1, 5, "x", "5"), (2, 2, "y", "of another feed"),
    ]


@pytest.mark.parametrize("most", [0, I.MOST_SENT])
def test_copies_and_tabs_are_matched_at_any_number(spark, monkeypatch, most):
    monkeypatch.setattr(I, "MOST_SENT", most)
    rows = [(p, 1, 7, n, ["A"] if n == 1 else [f"{p}-{n}"]) for p in (1, 2) for n in range(1, 5)]
    out = I.grid_to_records(spark.createDataFrame(rows + rows[2:6], SCHEMAS["sheet_cells"])).collect()
    assert sorted(r["values"]["A"] for r in out) == [f"{p}-{n}" for p in (1, 2) for n in range(2, 5)]


def test_tabs_that_share_their_headers_leave_the_grid_where_it_is(spark, monkeypatch):
    monkeypatch.setattr(I, "MOST_SENT", 64)
    names = [f"Tab {i}" for i in range(20)]
    chosen = tabs(spark, names).select("feed_id", "poll_id", "sheet_id", "sheet_name", F.array(F.lit("A"), F.lit("B")).alias("names"))
    grid = spark.createDataFrame([(1, 1, 100 + i, n, [str(n)]) for i in range(21) for n in (1, 2)], SCHEMAS["sheet_cells"])
    out = I.with_tab_columns(grid, chosen)
    assert "hashpartitioning" not in physical(out)
    got = sorted((r.sheet_id, r.row_number, r.sheet_name, tuple(r.names)) for r in out.collect())
    assert got == [(100 + i, n, names[i], ("A", "B")) for i in range(20) for n in (1, 2)]


def test_header_only_and_null_cells(spark):
    assert records_of(spark, [["A", "B"]]) == {}
    assert records_of(spark, [["A", None], [None, "1"], [None, None]]) == {2: {"A": ""}}


# ---------------------------------------------------------------- tab selection


def tabs(spark, names, poll_id=1, feed_id=1):
    rows = [(poll_id, feed_id, 100 + i, i, name) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, SCHEMAS["sheet_tabs"])


def month_pick(spark, names):
    out = I.select_month_sheets(polls(spark, [1]), tabs(spark, names), bindings(spark, True), months(spark))
    return [r.sheet_name for r in sorted(out.collect(), key=lambda r: r.sheet_order)]


def named_pick(spark, names, sheet_id=None, title=None):
    b = bindings(spark, True, sheet_id=sheet_id, sheet_title=title)
    return I.select_named_sheet(polls(spark, [1]), tabs(spark, names), b).collect()


def test_select_by_id_and_by_title(spark):
    [hit] = named_pick(spark, ["Вкладка", "Other"], sheet_id=100)
    assert hit.sheet_name == "Вкладка" and hit.error is None
    [miss] = named_pick(spark, ["A"], sheet_id=999)
    assert miss.sheet_id is None and miss.error == "sheet_not_found"
    [by_title] = named_pick(spark, ["  Январь  ", "Февраль"], title="январь")
    assert by_title.sheet_id == 100


@pytest.mark.parametrize(
    "names, expected",
    [
        (["Янв", "Февр", "Март"], ["Янв", "Февр", "Март"]),
        (["Март", "Январь", "Февраль"], ["Январь", "Февраль", "Март"]),
        (["Сводка", "Прочее"], ["Сводка"]),
        (["Янв", "Январь", "ЯНВАРЬ"], ["ЯНВАРЬ"]),
    ],
)
def test_month_tabs(spark, names, expected):
    assert month_pick(spark, names) == expected


def test_both_spellings_give_one_key(spark):
    keys = I.assign_row_keys(tabs(spark, ["Январь", "Янв", " Февраль ", "Сводка  "]), months(spark)).collect()
    got = {r.sheet_name: r.canonical_title for r in keys}
    assert got == {"Январь": "Янв", "Янв": "Янв", " Февраль ": "Февр", "Сводка  ": "Сводка"}


# ---------------------------------------------------------------- routing and notices

# A record in which every cell names its own column, so that a notice shows which column each line was taken from.
COLUMNS = (
    "Дата", "Клиент", "Номер счета", "Наименование услуги", "Цена клиенту", "Кол-во", "ед. изм.", "Менеджер", "Водитель",
)
RECORD = {column: f'"{column}" & <1>' for column in COLUMNS}

# Per command: the template it gets, and the printed label and column of each line.
PRINTED = [
    (
        "Точка, Счет, УПД",
        "full_eight",
        [
            ("Дата", "Дата"), ("Заказчик", "Клиент"), ("Транспорт", "Наименование услуги"), ("Цена Клиенту", "Цена клиенту"),
            ("Количество", "Кол-во"), ("Единица измерения", "ед. изм."), ("Менеджер", "Менеджер"),
        ],
    ),
    ("ИП, УПД к Счету", "upd_to_invoice", [("Счет", "Номер счета"), ("Дата", "Дата"), ("Менеджер", "Менеджер")]),
]


def render(spark, command, values=RECORD, brand=""):
    df = spark.createDataFrame([(command, values)], "command string, values map<string,string>")
    return R.render_rows(df, brand).collect()[0]


@pytest.mark.parametrize("command, template, lines", PRINTED)
def test_notice_lines_come_from_their_columns(spark, command, template, lines):
    got = render(spark, command)
    printed = [f"<b>{label}: </b>&quot;{column}&quot; &amp; &lt;1&gt;" for label, column in lines]
    assert got.template == template
    assert got.text.split("\n") == [f"<b>{command}</b>", *printed]
    without = render(spark, command, {k: v for k, v in RECORD.items() if k != "Менеджер"})
    assert without.text.split("\n") == [f"<b>{command}</b>", *printed[:-1]]


def test_brand_and_manager_only_where_the_template_has_them(spark):
    assert render(spark, "УПД к Счету", brand=" North & Co ").text.startswith("<b>North &amp; Co</b>\n<b>УПД к Счету</b>")
    ip = render(spark, "ИП Точка, Счет, Маршрут", brand="North")
    assert ip.template == "ip_seven" and "North" not in ip.text and "Менеджер" not in ip.text
    assert "Водитель" not in render(spark, "Точка Полная Инф").text


def test_blank_command_is_rejected(spark):
    got = render(spark, "")
    assert got.error == "blank_command" and got.text is None


# The advisory command labels and the template each routes to.
ROUTES = [
    ("Альфа, Счет, Маршрут", "default"),
    ("Альфа, Счет, УПД, Маршрут", "full_eight"),
    ("Альфа, Счет", "default"),
    ("Альфа, Счет, УПД", "full_eight"),
    ("Точка, Счет, Маршрут", "default"),
    ("Точка, Счет, УПД, Маршрут", "full_eight"),
    ("Точка, Счет", "default"),
    ("Точка, Счет, УПД", "full_eight"),
    ("ИП Точка, Счет, Маршрут", "ip_seven"),
    ("ИП Точка, Счет, Акт, Маршрут", "ip_seven"),
    ("УПД к Счету", "upd_to_invoice"),
    ("Точка Полная Инф", "default"),
    ("УПД", "legacy_upd"),
    ("ИП, УПД к Счету", "upd_to_invoice"),
    ("У П Д к Счету", "upd_to_invoice"),
    ("ИП Точка, Счет, УПД", "full_eight"),
    ("УПД к Счету 5", "full_eight"),
    ("УПД к Счёту", "legacy_upd"),
    ("Счет UPD", "legacy_upd"),
    ("ИП УПД", "legacy_upd"),
    ("Ипотека", "ip_seven"),
    ("Счет У П Д", "default"),
    ("Счет ＵＰＤ", "default"),
]


def test_routing_rules(spark):
    df = spark.createDataFrame([(c,) for c, _ in ROUTES], "command string")
    got = {r.command: r.t for r in df.select("command", R.route_template("command").alias("t")).collect()}
    assert got == dict(ROUTES)
    assert {t for _, t in ROUTES} == {t.name for t in TEMPLATES}


def test_vocabulary_lookup_ignores_case_and_commas_only(spark):
    vocab = spark.createDataFrame([(2, "Альфа, Счет")], SCHEMAS["command_vocab"])
    cmds = spark.createDataFrame([("альфа счет",), ("Альфа,Счет",)], "command string")
    got = {r.command: r.label for r in R.resolve_commands(cmds, vocab).collect()}
    assert got == {"альфа счет": "Альфа, Счет", "Альфа,Счет": None}


# ---------------------------------------------------------------- fingerprints


def fingerprint(spark, rows):
    signed = spark.createDataFrame(
        [(1, 1, s, n, c) for s, n, c in rows], "feed_id bigint, poll_id bigint, sheet_name string, row_number bigint, signature string"
    )
    return M.snapshot_fingerprint(polls(spark, [1]), signed).collect()[0].fingerprint


def test_fingerprint_values(spark):
    assert fingerprint(spark, [("Январь", 2, "Альфа, Счет")]) == "53344adfe817"
    assert fingerprint(spark, [("Январь", 10, "B"), ("Январь", 2, "A")]) == "2651666e07c5"
    assert fingerprint(spark, []) == hashlib.sha256(b"").hexdigest()[:12]


def test_fingerprints_of_polls_longer_than_a_batch(spark):
    sizes = {1: 25_000, 2: 0, 3: 1, 4: 10_000}
    rows = [(1, p, "Лист", n, f"команда {n % 7}") for p, size in sizes.items() for n in range(size)]
    signed = spark.createDataFrame(rows, "feed_id bigint, poll_id bigint, sheet_name string, row_number bigint, signature string")
    found = {r.poll_id: (r.rows, r.fingerprint) for r in M.snapshot_fingerprint(polls(spark, list(sizes)), signed).collect()}
    for p, size in sizes.items():
        strings = sorted(f"Лист:{n}:команда {n % 7}".encode() for n in range(size))
        assert found[p] == (size, hashlib.sha256(b"|".join(strings)).hexdigest()[:12])


# ---------------------------------------------------------------- alerts and delivery order


def test_alerts_begin_at_their_thresholds(spark):
    # initialized, sent, unchanged, with a command, keys before: flood, idle, empty state
    cases = [
        ((True, 40, 0, 80, 5), (True, False, False)),
        ((True, 39, 0, 80, 5), (False, False, False)),
        ((True, 40, 0, 79, 5), (False, False, False)),
        ((True, 40, 1, 80, 5), (False, False, False)),
        ((True, 0, 1, 1, 1), (False, True, False)),
        ((True, 0, 0, 1, 1), (False, False, False)),
        ((True, 0, 0, 0, 0), (False, False, True)),
        ((True, 50, 0, 90, 0), (True, False, True)),
        ((False, 50, 0, 90, 0), (False, False, False)),
        ((None, 0, 1, 1, 0), (False, False, False)),
    ]
    schema = "feed_id int, poll_id int, initialized boolean, sent int, unchanged int, with_command int, previous_keys int"
    metrics = spark.createDataFrame([(1, n, *counters) for n, (counters, _) in enumerate(cases)], schema)
    found = {r.poll_id: (r.flood, r.idle, r.empty_state) for r in M.feed_alerts(metrics).collect()}
    assert found == {n: alerts for n, (_, alerts) in enumerate(cases)}


def test_notices_go_out_by_tab_and_then_by_row(spark):
    rows = [(1, 1, 2, 3), (1, 1, 0, 10), (1, 1, 0, 9), (1, 1, 2, 2), (1, 2, 5, 7), (2, 3, 1, 1)]
    df = spark.createDataFrame(rows, "feed_id int, poll_id int, sheet_order int, row_number int")
    found = {(r.poll_id, r.seq): (r.sheet_order, r.row_number) for r in R.delivery_order(df).collect()}
    assert found == {(1, 1): (0, 9), (1, 2): (0, 10), (1, 3): (2, 2), (1, 4): (2, 3), (2, 1): (5, 7), (3, 1): (1, 1)}


# ---------------------------------------------------------------- throttle


def test_idle_hints_are_spaced_from_the_last_emission(spark):
    seconds = [1, 300, 601, 1200, 1201]
    rows = [(1, i, BASE_TIME + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    events = spark.createDataFrame(rows, "feed_id bigint, poll_id bigint, polled_at timestamp")
    emitted = sorted(r.poll_id for r in M.throttle_alerts(events, 600).collect())
    assert [seconds[i] for i in emitted] == [1, 601, 1201]
    assert M.throttle_alerts(events, 0).count() == 0


@pytest.mark.parametrize("spread", [5, 90, 40_000])
def test_hints_of_a_busy_feed_equal_a_scan_in_order(spark, spread):
    """Events of a minute apart or less cross many parts of the time line; some share their time, one has none."""
    choose = random.Random(spread)
    at, rows = 0, [(1, -1, None)]
    for poll in range(4000):
        at += choose.choice([0, 1, choose.randrange(spread)])
        rows.append((poll % 7 // 6 + 1, poll, BASE_TIME + dt.timedelta(seconds=at)))
    want, last = {-1}, {}
    for feed, poll, time in rows[1:]:
        if feed not in last or (time - last[feed]).total_seconds() >= 60:
            want.add(poll)
            last[feed] = time
    events = spark.createDataFrame(rows, "feed_id bigint, poll_id bigint, polled_at timestamp").repartition(4)
    found = M.throttle_alerts(events, 60).collect()
    assert len(found) == len(want) and {r.poll_id for r in found} == want
    assert {(r.feed_id, r.poll_id, r.polled_at) for r in found} <= set(rows)


# ---------------------------------------------------------------- purge days

MSG = "chat_id bigint, seq bigint, ts_ms bigint, body struct<mid: string, text: string>, sender struct<user_id: bigint, is_bot: boolean>"
# Made up for the tests: the three labels that make a text look like a notice, with numbers for values.
NOTICE = "\n".join(f"<b>{label}: </b>{number}" for number, label in enumerate(("Номер счета", "Клиент", "Дата")))
