"""Poll sequences through the change detector: what each poll sends and stores."""

import pytest
from helpers import actionable, bindings, months, physical, polls, send_log, state

from gridwatch.functions.presets import ChangePolicy
from gridwatch.operators import changes as C

A, B, C_ = "Альфа, Счет", "Точка, Счет", "УПД к Счету"


def run(spark, per_poll, policy=ChangePolicy(), initialized=False, stored=None, failures=(), canonical=True):
    signed = C.sign_rows(actionable(spark, per_poll))
    meta = C.initial_meta(bindings(spark, initialized, canonical=canonical))
    start = C.prepared_state(state(spark, stored or {}), meta, months(spark))
    seq = C.all_sequence(polls(spark, list(range(1, len(per_poll) + 1))))
    log = send_log(spark, list(failures)) if failures else None
    return C.run_steps(signed, seq, start, meta, policy, send_log=log)


def sent_per_poll(result, n):
    rows = result.decisions.collect()
    return [
        sum(1 for r in rows if r.poll_id == p and r.action == "send" and not r.failed) for p in range(1, n + 1)
    ]


def stored_after(result, poll_id):
    return {r.row_key: r.stored_command for r in result.decisions.collect() if r.poll_id == poll_id}


@pytest.mark.parametrize(
    "per_poll, policy, expected",
    [
        ([{"Янв:2": A}, {"Янв:2": A}], ChangePolicy(), [0, 0]),
        ([{"Янв:2": A}, {"Янв:2": A}], ChangePolicy(bootstrap_send=True), [1, 0]),
        ([{"Янв:2": A}, {"Янв:2": A}, {"Янв:2": A}], ChangePolicy(every_poll=True), [0, 1, 1]),
        ([{"Янв:2": ""}, {"Янв:2": A}], ChangePolicy(), [0, 1]),
        ([{"Янв:2": "Альфа, Счет"}, {"Янв:2": "Альфа Счет"}], ChangePolicy(), [0, 1]),
        ([{"Янв:2": A}, {"Янв:2": B}], ChangePolicy(), [0, 1]),
        ([{"Янв:2": A, "Янв:3": B}, {"Янв:2": B, "Янв:3": C_}], ChangePolicy(), [0, 2]),
        ([{"Янв:2": A, "Февр:2": B}, {"Янв:2": A, "Февр:2": C_}], ChangePolicy(), [0, 1]),
        ([{"Янв:2": A}, {"Янв:2": B}, {"Янв:2": A}], ChangePolicy(), [0, 1, 1]),
        ([{"Янв:2": A}, {"Янв:2": ""}, {"Янв:2": A}], ChangePolicy(), [0, 0, 1]),
        ([{"Янв:2": A}, {"Янв:2": "  Альфа,   Счет "}], ChangePolicy(), [0, 0]),
    ],
)
def test_sequences(spark, per_poll, policy, expected):
    assert sent_per_poll(run(spark, per_poll, policy), len(per_poll)) == expected


def test_catchup_holds_back_new_rows(spark):
    rows = {f"Янв:{n}": A for n in range(2, 9)}
    result = run(spark, [rows], ChangePolicy(catchup_threshold=5), initialized=True, stored={"Янв:2": A})
    assert sent_per_poll(result, 1) == [0]
    assert {r.action for r in result.decisions.collect() if r.row_key != "Янв:2"} == {"catchup"}
    assert len(stored_after(result, 1)) == 7
    assert result.gate.collect()[0].anomalies == 6


def test_catchup_still_sends_an_edited_known_row(spark):
    rows = {f"Янв:{n}": A for n in range(2, 9)}
    rows["Янв:2"] = B
    result = run(spark, [rows], ChangePolicy(catchup_threshold=5), initialized=True, stored={"Янв:2": A})
    assert sent_per_poll(result, 1) == [1]


def test_catchup_fills_empty_stored_commands(spark):
    keys = {f"Янв:{n}": A for n in range(2, 9)}
    result = run(spark, [keys], ChangePolicy(catchup_threshold=5), initialized=True, stored={k: "" for k in keys})
    assert sent_per_poll(result, 1) == [0]
    assert stored_after(result, 1) == keys


def test_threshold_is_strict(spark):
    rows = {f"Янв:{n}": A for n in range(2, 7)}
    result = run(spark, [rows], ChangePolicy(catchup_threshold=5), initialized=True)
    assert sent_per_poll(result, 1) == [5]


def test_failed_delivery_is_retried_next_poll(spark):
    per_poll = [{"Янв:2": A}, {"Янв:2": B}, {"Янв:2": B}]
    result = run(spark, per_poll, failures=[(2, "Янв:2")])
    assert sent_per_poll(result, 3) == [0, 0, 1]
    assert stored_after(result, 2) == {"Янв:2": A}


def test_failed_first_send_is_stored_empty(spark):
    result = run(spark, [{"Янв:2": A}], ChangePolicy(bootstrap_send=True), failures=[(1, "Янв:2")])
    assert stored_after(result, 1) == {"Янв:2": ""}


def test_failed_sends_can_hold_back_other_rows_as_catchup(spark):
    """The failed rows are stored empty, so with one new row the next poll is over the threshold."""
    first = {"Янв:2": A, "Янв:3": B, "Янв:4": C_}
    failures = [(1, "Янв:3"), (1, "Янв:4")]
    policy = ChangePolicy(catchup_threshold=2)
    result = run(spark, [first, first | {"Янв:5": A}], policy, initialized=True, stored={"Янв:2": A}, failures=failures)
    assert {r.row_key: r.action for r in result.decisions.collect() if r.poll_id == 2} == {
        "Янв:2": "unchanged", "Янв:3": "catchup", "Янв:4": "catchup", "Янв:5": "catchup",
    }
    assert {r.poll_id: r.anomalies for r in result.gate.collect()} == {1: 2, 2: 3}


def test_replay_rounds_take_only_rows_near_a_failure(spark, monkeypatch):
    rows = {f"Янв:{n}": A for n in range(2, 42)}
    per_poll = [rows, rows | {"Янв:2": B}, rows | {"Янв:2": B}]
    sizes, decide = [], C.decide

    def counted(rows, *rest):
        sizes.append(rows.count())
        return decide(rows, *rest)

    monkeypatch.setattr(C, "decide", counted)
    result = run(spark, per_poll, failures=[(2, "Янв:2")])
    assert sent_per_poll(result, 3) == [0, 0, 1]
    assert sizes[0] == sizes[-1] == 120
    assert sizes[1:-1] and set(sizes[1:-1]) == {2}


def test_removed_rows_leave_the_state(spark):
    result = run(spark, [{"Янв:2": A, "Янв:3": B}, {"Янв:2": A}])
    assert stored_after(result, 2) == {"Янв:2": A}


def test_legacy_keys_are_migrated_before_comparing(spark):
    result = run(spark, [{"Янв:2": A}], initialized=True, stored={"Январь:2": A}, canonical=False)
    assert sent_per_poll(result, 1) == [0]
    assert [r.action for r in result.decisions.collect()] == ["unchanged"]


def test_canonical_feeds_keep_stored_keys_as_they_are(spark):
    result = run(spark, [{"Янв:2": A}], initialized=True, stored={"Январь:2": A})
    assert sent_per_poll(result, 1) == [1]


def test_few_rows_are_found_without_shuffling_the_others(spark):
    rows = spark.range(20000).selectExpr("id % 7 AS feed_id", "id AS poll_id", "concat('Tab:', id) AS row_key", "id AS value")
    wanted = rows.filter("value % 100 = 3").select(*C.ROW_KEY)
    found = C.likely_rows(rows, wanted)
    assert found.columns == rows.columns
    assert found.join(wanted, C.ROW_KEY).count() == 200
    assert found.count() < 4000
    assert C.likely_rows(rows, wanted.filter("false")).count() == 0
    assert "hashpartitioning(feed_id" not in physical(found)
