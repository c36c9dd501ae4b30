"""The poll service on two made-up feeds: failing deliveries, a crash before a commit, and a tab that was renamed."""
from pathlib import Path

import helpers as H
import pytest

from gridwatch.functions.presets import ChangePolicy, WatchConfig
from gridwatch.operators import changes
from gridwatch.plans import poll, reports
from gridwatch.sources.tables import SCHEMAS
from gridwatch.streaming import watch as W

#: Poll: (feed, tab title, commands from row 2 on).
POLLS = {
    1: (1, "Март", ["УПД", "Счет"]),
    2: (1, "Март", ["УПД", "Счет 2"]),
    3: (1, "март ", ["УПД", "Счет 2"]),
    4: (2, "Лист", ["Акт"]),
    5: (2, "Другой", ["Акт 2"]),
}
#: The manifest's files, in order of arrival.
FILES = [(1, 4), (2, 5), (3,)]


@pytest.fixture
def folder(spark, tmp_path):
    def write(name, df, mode="errorifexists"):
        df.coalesce(1).write.mode(mode).parquet(f"{tmp_path}/{name}.parquet")

    tabs = [(p, feed, 0, 0, title) for p, (feed, title, _) in POLLS.items()]
    cells = [(p, feed, 0, 1, ["Бухгалтеру в чат"]) for p, (feed, _, _) in POLLS.items()]
    cells += [(p, feed, 0, n, [c]) for p, (feed, _, commands) in POLLS.items() for n, c in enumerate(commands, 2)]
    write("sheet_tabs", spark.createDataFrame(tabs, SCHEMAS["sheet_tabs"]))
    write("sheet_cells", spark.createDataFrame(cells, SCHEMAS["sheet_cells"]))
    write("feed_bindings", H.bindings(spark, True).union(H.bindings(spark, True, feed_id=2, sheet_title="лист")))
    write("watch_state", H.state(spark, {"Март:2": "УПД"}))
    write("send_log", H.send_log(spark, [(2, "Март:3")]))
    write("month_titles", H.months(spark))
    for ids in FILES:
        for p in ids:
            write("sheet_polls", H.polls(spark, [p], feed_id=POLLS[p][0]), "append")
    return str(tmp_path)


def recording_transport(log):
    class Transport:
        """Notes every attempt in a file of its own; poll 2's notices always fail."""

        retry_delay = 0.0

        def __call__(self, notice, attempt):
            import uuid

            with open(f"{log}/{notice['poll_id']}-{attempt}-{uuid.uuid4().hex}", "w"):
                return notice["poll_id"] != 2

    return Transport()


def test_snapshots_are_decided_once_over_several_batches(spark, folder, tmp_path_factory):
    """Polls that arrive between restarts, one twice and one late; a failed send; and a tab that was renamed."""
    work, arriving = str(tmp_path_factory.mktemp("work")), str(tmp_path_factory.mktemp("arriving"))
    for name in ("sheet_tabs", "sheet_cells", "feed_bindings", "watch_state", "send_log", "month_titles"):
        (Path(arriving) / f"{name}.parquet").symlink_to(f"{folder}/{name}.parquet")
    batches = [(1, 4), (1, 3), (2, 5), ()]  # poll 2 was polled before poll 3
    found = []
    for ids in batches:
        for p in ids:
            H.polls(spark, [p], feed_id=POLLS[p][0]).write.mode("append").parquet(f"{arriving}/sheet_polls.parquet")
        W.watch_snapshots(spark, arriving, work).awaitTermination()
        found.append(sorted((r.poll_id, r.row_key, r.action) for r in W.snapshot_decisions(spark, work).collect()))
    first = [(1, "Март:2", "unchanged"), (1, "Март:3", "sent"), (4, "Лист:2", "sent")]
    second = sorted([*first, (3, "Март:2", "unchanged"), (3, "Март:3", "sent")])
    assert found == [first, second, second, second]
    assert [tuple(r) for r in W.late_arrivals(spark, work).collect()] == [(1, 2)]
    outbox = {(r.poll_id, r.row_key, r.seq, r.chat_id, r.delivered) for r in W.snapshot_outbox(spark, arriving, work).collect()}
    assert outbox == {(1, "Март:3", 1, -100, True), (3, "Март:3", 1, -100, True), (4, "Лист:2", 1, -100, True)}


def test_a_failed_send_is_decided_again_at_the_next_poll(spark, folder, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("work"))
    W.watch_snapshots(spark, folder, work, max_files=1).awaitTermination()
    actions = {(r.poll_id, r.action) for r in W.snapshot_decisions(spark, work).where("row_key = 'Март:3'").collect()}
    assert actions == {(1, "sent"), (2, "send_failed"), (3, "sent")}


def test_a_preview_shows_only_notices_that_change(spark, folder):
    def preview(current, planned):
        rows = reports.preview_settings(spark, folder, current, planned).collect()
        return {(r.poll_id, r.row_key): (r.current_text, r.planned_text) for r in rows}

    now, always = WatchConfig(), WatchConfig(policy=ChangePolicy(every_poll=True))
    assert preview(now, now) == {}
    added = preview(now, always)
    assert set(added) == {(1, "Март:2"), (2, "Март:2"), (3, "Март:2"), (3, "Март:3")}
    assert all(before is None and after for before, after in added.values())
    assert preview(always, now) == {key: (after, before) for key, (before, after) in added.items()}
    branded = preview(always, WatchConfig(brand="Ромашка", policy=always.policy))
    assert set(branded) == {(p, "Март:2") for p in (1, 2, 3)}  # other notices print no brand
    assert all(before and "Ромашка" in after and "Ромашка" not in before for before, after in branded.values())


def test_a_preview_replays_the_history_once_if_both_settings_watch_the_same_column(spark, folder, monkeypatch):
    replays, run_steps = [], changes.run_steps
    monkeypatch.setattr(changes, "run_steps", lambda *args, **options: replays.append(1) or run_steps(*args, **options))
    always = ChangePolicy(every_poll=True)
    same = reports.preview_settings(spark, folder, WatchConfig(policy=always), WatchConfig(brand="Ромашка", policy=always))
    assert same.count() == 3 and len(replays) == 1
    other = reports.preview_settings(spark, folder, WatchConfig(), WatchConfig(watched_column="Клиент"))
    assert all(r.current_text and r.planned_text is None for r in other.collect()) and other.count() > 0
    assert len(replays) == 3
