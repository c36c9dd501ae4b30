"""Reports without an SQL statement, checked against plain-Python versions on the small tables."""

from collections import defaultdict

import pytest
from conftest import data_dir
from helpers import failed_pairs, simulate

from gridwatch.operators import changes as C
from gridwatch.plans import reports
from gridwatch.plans.reports import job

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_replay_with_failures_matches_sequential_polls(spark, scale):
    j = job(spark, data_dir(scale))
    steps = C.plan_steps(C.all_sequence(j.inputs.polls), j.meta).collect()
    rows = j.signed.select("feed_id", "poll_id", "row_key", "signature").collect()
    start = defaultdict(dict)
    for r in j.start_state.collect():
        start[r.feed_id][r.row_key] = r.command
    want = simulate(steps, rows, start, failed_pairs(j.inputs.send_log.collect()))
    got = {(r.feed_id, r.poll_id, r.row_key): r.action for r in reports.replay_with_failures(spark, data_dir(scale)).collect()}
    assert got == want
    replay = {(r.feed_id, r.poll_id, r.row_key): r.action for r in reports.replay_history(spark, data_dir(scale)).collect()}
    no_failures = {k: "send" if a == "sent" else a for k, a in simulate(steps, rows, start, set()).items()}
    assert replay == no_failures


@pytest.mark.parametrize("scale", SCALES)
def test_throttle_matches_a_sequential_scan(spark, scale):
    got = {(r.feed_id, r.poll_id) for r in reports.throttle_alerts(spark, data_dir(scale)).collect()}
    polls = {}
    for r in job(spark, data_dir(scale)).inputs.polls.collect():
        polls[r.poll_id] = r
    want = set()
    per_feed = defaultdict(list)
    for r in polls.values():
        per_feed[r.feed_id].append(r)
    for feed, rs in per_feed.items():
        last = None
        for r in sorted(rs, key=lambda r: (r.polled_at, r.poll_id)):
            if last is None or (r.polled_at - last).total_seconds() >= 600:
                want.add((feed, r.poll_id))
                last = r.polled_at
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_metrics_agree_with_decisions(spark, scale):
    folder = data_dir(scale)
    metrics = {(r.feed_id, r.poll_id): r for r in reports.poll_metrics(spark, folder).collect()}
    decisions = reports.decide_changes(spark, folder).collect()
    counts = defaultdict(lambda: defaultdict(int))
    for d in decisions:
        counts[(d.feed_id, d.poll_id)][d.action] += 1
        counts[(d.feed_id, d.poll_id)]["rows"] += 1
    for key, m in metrics.items():
        c = counts.get(key, {})
        assert m.with_command == c.get("rows", 0) == m.next_keys
        assert m.unchanged == c.get("unchanged", 0)
        assert m.silent == c.get("bootstrap", 0) + c.get("catchup", 0)
        assert m.sent <= c.get("send", 0)
    alerts = {(r.feed_id, r.poll_id): r for r in reports.feed_alerts(spark, folder).collect()}
    assert set(alerts) == set(metrics)


@pytest.mark.parametrize("scale", SCALES)
def test_outbox_is_numbered_and_identified(spark, scale):
    folder = data_dir(scale)
    out = reports.render_outbox(spark, folder).collect()
    sends = {(d.feed_id, d.poll_id, d.row_key) for d in reports.decide_changes(spark, folder).collect() if d.action == "send"}
    assert {(r.feed_id, r.poll_id, r.row_key) for r in out} == sends
    assert len({r.notice_id for r in out}) == len(out)
    per_poll = defaultdict(list)
    for r in out:
        per_poll[(r.feed_id, r.poll_id)].append(r)
    for rs in per_poll.values():
        ordered = sorted(rs, key=lambda r: r.seq)
        assert [r.seq for r in ordered] == list(range(1, len(rs) + 1))
        keys = [(r.row_key.rsplit(":", 1)[0], int(r.row_key.rsplit(":", 1)[1])) for r in ordered]
        assert all(r.text.startswith("<b>") for r in ordered)
        assert len(keys) == len(set(keys))


@pytest.mark.parametrize("scale", SCALES)
def test_retry_outcomes_follow_the_replay(spark, scale):
    folder = data_dir(scale)
    replay = defaultdict(list)
    ranks = {r.poll_id: r.poll_rank for r in C.all_sequence(job(spark, folder).inputs.polls).collect()}
    for r in reports.replay_with_failures(spark, folder).collect():
        if r.action in ("sent", "send_failed"):
            replay[(r.feed_id, r.row_key)].append((ranks[r.poll_id], r.poll_id, r.action))
    want = {}
    for (feed, key), rs in replay.items():
        rs.sort()
        for i, (_, poll, action) in enumerate(rs):
            if action == "send_failed":
                nxt = rs[i + 1] if i + 1 < len(rs) else None
                want[(feed, poll, key)] = (nxt[1] if nxt else None, nxt is not None and nxt[2] == "sent")
    got = {(r.feed_id, r.poll_id, r.row_key): (r.retried_poll_id, r.recovered) for r in reports.retry_outcomes(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_notice_latency_follows_the_retries(spark, scale):
    folder = data_dir(scale)
    j = job(spark, folder)
    seq = {r.poll_id: r for r in C.all_sequence(j.inputs.polls).collect()}
    ok_at = {}
    for r in j.inputs.send_log.collect():
        if r.ok:
            k = (r.poll_id, r.row_key)
            ok_at[k] = min(ok_at.get(k, r.attempted_at), r.attempted_at)
    per_key = defaultdict(list)
    for r in reports.replay_with_failures(spark, folder).collect():
        if r.action in ("sent", "send_failed"):
            per_key[(r.feed_id, r.row_key)].append((seq[r.poll_id].poll_rank, r.poll_id, r.signature, r.action))
    want = {}
    for (feed, key), events in per_key.items():
        events.sort()
        run = None
        for i, (rank, poll, sig, action) in enumerate(events):
            prev = events[i - 1] if i else None
            if not (prev and prev[3] == "send_failed" and prev[2] == sig and prev[0] == rank - 1):
                run = {"first": poll, "sig": sig, "done": None, "tried": 0}
                want[(feed, key, poll)] = run
            run["tried"] += 1
            if action == "sent" and run["done"] is None:
                run["done"] = poll
    got = {(r.feed_id, r.row_key, r.first_poll_id): r for r in reports.notice_latency(spark, folder).collect()}
    assert set(got) == set(want)
    for k, run in want.items():
        r = got[k]
        assert (r.signature, r.delivered_poll_id, r.polls_tried) == (run["sig"], run["done"], run["tried"])
        delivered = ok_at.get((run["done"], k[1])) if run["done"] is not None else None
        assert r.delivered_at == delivered
        if delivered is not None:
            assert r.latency_seconds == pytest.approx((delivered - seq[run["first"]].polled_at).total_seconds())


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("min_changes", [1, 3])
def test_command_churn_counts_changes_per_local_day(spark, scale, min_changes):
    import datetime as dt
    from zoneinfo import ZoneInfo

    folder = data_dir(scale)
    j = job(spark, folder)
    seq = sorted(C.all_sequence(j.inputs.polls).collect(), key=lambda r: (r.feed_id, r.poll_rank))
    snap = defaultdict(dict)
    for r in j.signed.select("feed_id", "poll_id", "row_key", "signature").collect():
        snap[(r.feed_id, r.poll_id)][r.row_key] = r.signature
    counts = defaultdict(list)
    for prev, cur in zip(seq, seq[1:]):
        if prev.feed_id != cur.feed_id:
            continue
        a, b = snap[(prev.feed_id, prev.poll_id)], snap[(cur.feed_id, cur.poll_id)]
        day = cur.polled_at.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Europe/Moscow")).date()
        for key in set(a) | set(b):
            if a.get(key, "") != b.get(key, ""):
                counts[(cur.feed_id, key, day)].append(b.get(key, ""))
    want = {k: (len(v), len(set(v))) for k, v in counts.items() if len(v) >= min_changes}
    got = {
        (r.feed_id, r.row_key, r.day): (r.changes, r.distinct_commands)
        for r in reports.command_churn(spark, folder, min_changes).collect()
    }
    assert got == want
