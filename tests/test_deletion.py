"""Deleting notices from chats: which are chosen, what is handed over, and what stays in the log.  All messages are made up."""

from gridwatch.operators.deletion import delete_notices
from gridwatch.sources.tables import SCHEMAS

DAY_MS = 86_400_000
MARCH = 1_772_312_400_000  # 1 March 2026, 00:00 in Moscow


def deleter_noting(folder):
    class Deleter:
        """Notes every message that it is asked to delete; refuses one and fails at another."""

        def __call__(self, asked):
            import uuid

            (folder / f"{asked['chat_id']}-{asked['mid']}-{uuid.uuid4().hex}").touch()
            if asked["mid"] == "broken":
                raise ConnectionError("made-up outage")
            return asked["mid"] != "refused"

    return Deleter()


def test_an_empty_log_gives_no_rows(spark, tmp_path):
    nothing = spark.createDataFrame([], SCHEMAS["chat_messages"])
    assert delete_notices(nothing, nothing, str(tmp_path)).collect() == []
