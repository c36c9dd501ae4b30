"""Random poll sequences: the relational state machine equals the poll-by-poll decision table."""

from functools import reduce
from types import SimpleNamespace

from helpers import actionable, bindings, months, nfkc, polls, send_log, simulate, state
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.functions.presets import ChangePolicy
from gridwatch.functions.text import py_clean
from gridwatch.operators import changes as C

KEYS = ["Янв:2", "Янв:3", "Февр:2"]
# Commands that differ, match after cleaning, differ only by a comma, or are blank.
COMMANDS = ["", "   ", "Альфа, Счет", " Альфа,  Счет ", "Альфа Счет", "УПД к Счету", "ИП Точка"]

poll_strategy = st.dictionaries(st.sampled_from(KEYS), st.sampled_from(COMMANDS))
case_strategy = st.fixed_dictionaries(
    {
        "polls": st.lists(poll_strategy, min_size=1, max_size=4),
        "stored": st.dictionaries(st.sampled_from(KEYS), st.sampled_from(["", "Альфа, Счет", "УПД к Счету"])),
        "initialized": st.booleans(),
        "bootstrap_send": st.booleans(),
        "every_poll": st.booleans(),
        "threshold": st.sampled_from([0, 1, 2]),
        "failures": st.sets(st.tuples(st.integers(1, 4), st.sampled_from(KEYS)), max_size=4),
    }
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=case_strategy)
def test_random_sequences(spark, case):
    per_poll = case["polls"]
    n = len(per_poll)
    failures = sorted((p, k) for p, k in case["failures"] if p <= n)
    policy = ChangePolicy(case["bootstrap_send"], case["every_poll"], case["threshold"])

    signed = C.sign_rows(actionable(spark, per_poll))
    meta = C.initial_meta(bindings(spark, case["initialized"]))
    start = C.prepared_state(state(spark, case["stored"]), meta, months(spark))
    seq = C.all_sequence(polls(spark, list(range(1, n + 1))))
    log = send_log(spark, failures) if failures else None
    run = C.run_steps(signed, seq, start, meta, policy, send_log=log)
    got = {}
    for r in run.decisions.collect():
        action = r.action
        if action == "send":
            action = "send_failed" if r.failed else "sent"
        got[(r.feed_id, r.poll_id, r.row_key)] = action

    steps = [
        SimpleNamespace(feed_id=1, poll_id=p, poll_rank=p, rebind=False, initialized=case["initialized"] if p == 1 else True)
        for p in range(1, n + 1)
    ]
    rows = [
        SimpleNamespace(feed_id=1, poll_id=p, row_key=k, signature=nfkc(py_clean(c)))
        for p, cmds in enumerate(per_poll, start=1)
        for k, c in cmds.items()
        if py_clean(c)
    ]
    want = simulate(steps, rows, {1: dict(case["stored"])}, set(failures), policy)
    assert got == want


def test_later_rounds_take_only_feeds_that_changed(spark, monkeypatch):
    """Feed 1 has no failure, feed 2 one without effect on later polls, feed 3 one that a later poll repeats."""
    commands = [{"Март:2": "A"}, {"Март:2": "B"}, {"Март:2": "B"}, {"Март:2": "B"}]
    failures = {2: [(24, "Март:2")], 3: [(32, "Март:2"), (33, "Март:2")]}
    frames = []
    for feed in (1, 2, 3):
        rows = actionable(spark, commands, feed).withColumn("poll_id", F.col("poll_id") + 10 * feed)
        ids = [10 * feed + n for n in range(1, 5)]
        frames.append((C.sign_rows(rows), polls(spark, ids, feed), bindings(spark, True, feed), send_log(spark, failures.get(feed, []), feed)))
    signed, manifest, known, log = (reduce(DataFrame.unionByName, parts) for parts in zip(*frames, strict=True))
    rounds, decide = [], C.decide

    def counted(rows, prev, steps, policy):
        rounds.append(sorted(r.feed_id for r in steps.select("feed_id").distinct().collect()))
        return decide(rows, prev, steps, policy)

    monkeypatch.setattr(C, "decide", counted)
    meta = C.initial_meta(known)
    start = C.prepared_state(state(spark, {"Март:2": "A"}), meta, months(spark))
    run = C.run_steps(signed, C.all_sequence(manifest), start, meta, ChangePolicy(), send_log=log)
    got = {(r.poll_id, r.action, r.failed) for r in run.decisions.filter("action = 'send'").collect()}
    assert got == {(12, "send", False), (21, "send", False), (22, "send", False), (31, "send", False), (32, "send", True), (33, "send", True), (34, "send", False)}
    assert rounds[0] == [1, 2, 3] and rounds[-1] == [1, 2, 3]  # the last call only counts anomalies
    assert rounds[1:-1] and all(feeds == [3] for feeds in rounds[1:-1])
