"""Reports on sent notices and the ledger, checked against plain Python on the small tables."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from conftest import data_dir

from gridwatch.functions import presets as P
from gridwatch.operators import changes as C
from gridwatch.operators import reconcile as B
from gridwatch.operators import render as R
from gridwatch.plans import reports

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def history(spark):
    """Every actionable row with its text, the keys of the sent ones, and the steps of each poll."""
    j = reports.job(spark, data_dir(SCALE))
    rows = {(r.feed_id, r.poll_id, r.row_key): r for r in R.render_rows(j.signed).collect()}
    sent = [
        (r.feed_id, r.poll_id, r.row_key)
        for r in reports.replay_with_failures(spark, data_dir(SCALE)).collect()
        if r.action == "sent"
    ]
    steps = {r.poll_id: r for r in C.plan_steps(C.all_sequence(j.inputs.polls), j.meta).collect()}
    chats = {r.feed_id: r.chat_id for r in j.inputs.bindings.collect()}
    return rows, sent, steps, chats


def test_field_completeness_counts_missing_fields(spark, history):
    rows, sent, _, _ = history
    fields = {t.name: t.fields for t in P.TEMPLATES}
    want = defaultdict(lambda: [0, 0])
    for key in sent:
        for label, aliases in fields[rows[key].template]:
            count = want[(key[0], rows[key].template, label)]
            count[0] += 1
            count[1] += not any(rows[key]["values"].get(a) for a in aliases)
    got = reports.field_completeness(spark, data_dir(SCALE)).collect()
    assert {(r.feed_id, r.template, r.field): [r.notices, r.missing] for r in got} == want
    assert all(r.share == r.missing / r.notices for r in got)


def test_repeated_notices_count_equal_texts(spark, history):
    rows, sent, steps, chats = history
    groups = defaultdict(list)
    for key in sent:
        if key[0] in chats:
            groups[(chats[key[0]], rows[key].text)].append(key)
    want = {
        k: (len(v), len({(f, r) for f, _, r in v}), min(steps[p].polled_at for _, p, _ in v), max(steps[p].polled_at for _, p, _ in v))
        for k, v in groups.items()
        if len(v) >= 2
    }
    got = reports.repeated_notices(spark, data_dir(SCALE)).collect()
    assert {(r.chat_id, r.text): (r.notices, r.source_rows, r.first_polled_at, r.last_polled_at) for r in got} == want


def test_outdated_notices_compare_the_last_text_sent(spark, history):
    rows, sent, steps, _ = history
    swap = defaultdict(int)
    for s in steps.values():
        swap[s.feed_id] = max(swap[s.feed_id], s.poll_rank if s.rebind else 0)
    last = {}
    for feed, poll, key in sorted(sent, key=lambda k: steps[k[1]].poll_rank):
        if steps[poll].poll_rank >= swap[feed]:
            last[feed, key] = poll
    want = {
        (feed, key): (poll, last[feed, key], rows[feed, last[feed, key], key].text, row.text)
        for (feed, poll, key), row in rows.items()
        if steps[poll].next_poll_id is None and (feed, key) in last and rows[feed, last[feed, key], key].text != row.text
    }
    got = reports.outdated_notices(spark, data_dir(SCALE)).collect()
    assert {(r.feed_id, r.row_key): (r.poll_id, r.sent_poll_id, r.sent_text, r.current_text) for r in got} == want


def test_policy_backtest_agrees_with_the_replay(spark):
    got = {(r.policy, r.feed_id): r for r in reports.policy_backtest(spark, data_dir(SCALE)).collect()}
    acts = Counter((r.feed_id, r.action) for r in reports.replay_history(spark, data_dir(SCALE)).collect())
    for (policy, feed), r in got.items():
        counts = (r.bootstrap, r.unchanged, r.catchup, r.sends)
        current = tuple(acts[feed, act] for act in ("bootstrap", "unchanged", "catchup", "send"))
        assert sum(counts) == sum(current) and r.largest_poll <= r.sends
        assert policy != "current" or counts == current
        assert policy != "every_poll" or r.unchanged == r.catchup == 0
        assert policy != "no_catchup" or r.catchup == 0


def test_unbilled_turnover_adds_readable_amounts(spark):
    j = reports.latest_poll_job(spark, data_dir(SCALE))
    want = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0), 0])
    for r in j.records.collect():
        v = r["values"]
        client = (v.get("Клиент") or v.get("Заказчик") or "").lower()
        try:
            month = dt.datetime.strptime(v.get("Дата") or "", "%d.%m.%Y").date().replace(day=1)
        except ValueError:
            month = None
        total = v.get("Сумма клиенту") or ""
        bare = "".join(total.split()).removesuffix("руб.")
        readable = re.fullmatch(r"-?[0-9]{1,15}([.,][0-9]{1,2})?", bare)
        amount = Decimal(bare.replace(",", ".")) if readable else Decimal(0)
        unbilled = not v.get(P.WATCHED_COLUMN)
        row = want[(r.feed_id, client, month)]
        for at, more in enumerate((1, amount, unbilled, amount * unbilled, bool(total) and not readable)):
            row[at] += more
    got = reports.unbilled_turnover(spark, data_dir(SCALE)).collect()
    assert {(r.feed_id, r.client, r.month): list(r[3:]) for r in got} == want


def test_reconciliation_lets_notices_choose_in_order(spark):
    """Made-up notices and messages, dense enough that they compete."""
    rng, base = random.Random(3), dt.datetime(2026, 3, 2, 9)
    notices = [(p, f"r{p % 3}", base + dt.timedelta(seconds=rng.randrange(900)), rng.choice([1, 2, None])) for p in range(60)]
    messages = [(rng.choice([1, 2]), s, f"m{s}" if s % 4 else None, 1772442000000 + 1000 * rng.randrange(900)) for s in range(60)]
    receipts = [(p, 1, f"r{p % 3}", 1, f"m{rng.randrange(60)}") for p in range(0, 60, 2)]
    want, free = {}, {m[1]: m for m in messages}
    ordered = sorted(notices, key=lambda n: (n[2], n[0], n[1]))

    def choose(fits):
        for n in ordered:
            options = [(m[3], s) for s, m in free.items() if m[0] == n[3] and fits(n, m)]
            if options and n[0] not in want:
                want[n[0]] = min(options)[1]
                del free[want[n[0]]]

    choose(lambda n, m: m[2] is not None and any(r[0] == n[0] and r[4] == m[2] for r in receipts))
    choose(lambda n, m: 0 <= m[3] / 1000 - n[2].replace(tzinfo=dt.timezone.utc).timestamp() <= 20)
    got = B.reconcile(
        spark.createDataFrame(notices, "poll_id bigint, row_key string, sent_at timestamp, chat_id bigint"),
        spark.createDataFrame(messages, "chat_id bigint, seq bigint, mid string, ts_ms bigint"),
        spark.createDataFrame(receipts, "poll_id bigint, feed_id bigint, row_key string, attempt int, mid string"),
        20,
    ).collect()
    assert {r.poll_id: r.seq for r in got if r.status == "seen"} == want
    assert {r.poll_id for r in got if r.status == "unseen"} == {n[0] for n in notices} - set(want)
    assert {r.seq for r in got if r.status == "no_notice"} == set(free)


def test_missed_notices_equal_a_walk_back_through_the_polls(spark):
    folder = data_dir("sf0.001")
    j = reports.job(spark, folder)
    run = j.history_delivered
    steps = {(r.feed_id, r.poll_rank): r for r in run.steps.collect()}
    latest = {}
    for feed, rank in steps:
        latest[feed] = max(rank, latest.get(feed, 0))
    rows = {}
    for r in run.decisions.withColumn("done", reports.delivered_action()).collect():
        rows[r.feed_id, r.poll_rank, r.row_key] = r
    want = set()
    for (feed, rank, row_key), row in rows.items():
        if rank != latest[feed]:
            continue
        actions, at = [], rank
        while (found := rows.get((feed, at, row_key))) and found.signature == row.signature:
            actions.append(found.done)
            since = found.polled_at
            if steps[feed, at].rebind:
                break
            at -= 1
        missed = [a for a in actions if a in ("bootstrap", "catchup", "send_failed")]
        if missed and "sent" not in actions:
            want.add((feed, row_key, row.poll_id, since, missed[0]))
    got = reports.missed_notices(spark, folder).collect()
    assert {(r.feed_id, r.row_key, r.poll_id, r.since, r.reason) for r in got} == want and len(got) == len(want) > 0
    assert all(r.text for r in got)
