"""An archive of full snapshots in which a grid row is stored once for as long as it stays the same.

A run is a row of a tab with equal cells over consecutive polls of its feed, from ``first_poll_id`` to ``last_poll_id``.  Polls
may be added in any order.  One that belongs inside stored runs cuts them, and the pieces are joined again where its rows are
the same.  Runs that no new poll lies in or next to are neither compared nor sorted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.store import VersionedStore
from ..sources.tables import Inputs
from .ingest import complete_polls, distinct_wide_grid, poll_sequence

RUN_SCHEMA = (
    "feed_id bigint, sheet_id bigint, row_number bigint, first_poll_id bigint, last_poll_id bigint, polls bigint, "
    "cells array<string>"
)
POLL_SCHEMA = "feed_id bigint, poll_id bigint, polled_at timestamp"
ROW = ["feed_id", "sheet_id", "row_number"]
RUN_COLUMNS = [*ROW, "first_poll_id", "last_poll_id", "polls", "cells"]


def _places(known: DataFrame, new: DataFrame) -> DataFrame:
    """All polls in order, with the number of new ones up to each poll (``block``), before its left and up to its right neighbour.

    Stored polls with one ``block`` have no new poll between them.
    """
    polls = known.withColumn("new", F.lit(0)).unionByName(new.withColumn("new", F.lit(1)))
    in_order = Window.partitionBy("feed_id").orderBy("poll_rank")

    def new_up_to(offset: int) -> F.Column:
        return F.coalesce(F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, offset)), F.lit(0))

    return poll_sequence(polls).select(
        "feed_id", "poll_id", "poll_rank", "new",
        new_up_to(0).alias("block"), new_up_to(-2).alias("new_before"), new_up_to(1).alias("new_after"),
    )


def _located(runs: DataFrame, places: DataFrame) -> DataFrame:
    first = places.select(
        "feed_id", F.col("poll_id").alias("first_poll_id"),
        F.col("poll_rank").alias("first"), F.col("block").alias("first_block"), "new_before",
    )
    last = places.select(
        "feed_id", F.col("poll_id").alias("last_poll_id"),
        F.col("poll_rank").alias("last"), F.col("block").alias("last_block"), "new_after",
    )
    return runs.join(first, ["feed_id", "first_poll_id"]).join(last, ["feed_id", "last_poll_id"])


def _joined(pieces: DataFrame) -> DataFrame:
    """Pieces (a row's cells from place ``first`` to ``last``) with each series of adjoining, equal ones made one."""
    in_order = Window.partitionBy(*ROW).orderBy("first")
    goes_on = (F.lag("last").over(in_order) == F.col("first") - 1) & F.lag("cells").over(in_order).eqNullSafe(F.col("cells"))
    starts = pieces.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    return starts.withColumn("run", F.sum("starts").over(in_order)).groupBy(*ROW, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.any_value("cells").alias("cells")
    )


def add_polls(runs: DataFrame, known: DataFrame, new: DataFrame, cells: DataFrame) -> DataFrame:
    """The runs of the polls ``known``, brought up to date with the grid rows of the polls ``new``."""
    places = materialize(_places(known, new), "archive-places")
    located = _located(runs, places)
    touched = F.col("new_after") > F.col("new_before")

    blocks = places.filter("new = 0").groupBy("feed_id", "block").agg(
        F.min("poll_rank").alias("block_first"), F.max("poll_rank").alias("block_last")
    )
    cut = located.filter(touched).withColumn("block", F.explode(F.sequence("first_block", "last_block")))
    pieces = cut.join(blocks, ["feed_id", "block"]).select(
        *ROW, F.greatest("first", "block_first").alias("first"), F.least("last", "block_last").alias("last"), "cells"
    )
    arrived = places.filter("new = 1").select("feed_id", "poll_id", F.col("poll_rank").alias("first"))
    rows = distinct_wide_grid(cells).drop("feed_id").join(arrived, "poll_id")
    joined = _joined(pieces.unionByName(rows.select(*ROW, "first", F.col("first").alias("last"), "cells")))

    for end in ("first", "last"):
        ids = places.select("feed_id", F.col("poll_rank").alias(end), F.col("poll_id").alias(f"{end}_poll_id"))
        joined = joined.join(ids, ["feed_id", end])
    changed = joined.withColumn("polls", F.col("last") - F.col("first") + 1)
    return changed.select(RUN_COLUMNS).unionByName(located.filter(~touched).select(RUN_COLUMNS))


def rebuild_grid(runs: DataFrame, known: DataFrame, chosen: DataFrame) -> DataFrame:
    """The grid rows of the chosen polls (``poll_id``), each once.

    A run is unfolded only between its feed's first and last chosen poll.
    """
    order = poll_sequence(known).select("feed_id", "poll_id", "poll_rank")
    wanted = order.join(chosen.select("poll_id").distinct(), "poll_id")
    span = wanted.groupBy("feed_id").agg(F.min("poll_rank").alias("least"), F.max("poll_rank").alias("most"))
    for end in ("first", "last"):
        ranks = order.select("feed_id", F.col("poll_id").alias(f"{end}_poll_id"), F.col("poll_rank").alias(end))
        runs = runs.join(ranks, ["feed_id", f"{end}_poll_id"])
    start, stop = F.greatest("first", "least"), F.least("last", "most")
    within = runs.join(span, "feed_id").filter(start <= stop)
    unfolded = within.withColumn("poll_rank", F.explode(F.sequence(start, stop)))
    return unfolded.join(wanted, ["feed_id", "poll_rank"]).select("poll_id", "feed_id", "sheet_id", "row_number", "cells")


class SnapshotArchive:
    """The archive in a folder that all executors share.  Each addition writes a new version, which counts once complete."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = VersionedStore(spark, folder)

    def _table(self, name: str, schema: str) -> DataFrame:
        found = self.store.read(name, schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    @property
    def runs(self) -> DataFrame:
        return self._table("runs", RUN_SCHEMA)

    @property
    def polls(self) -> DataFrame:
        return self._table("polls", POLL_SCHEMA)

    def add(self, inputs: Inputs) -> None:
        """Add the complete polls that the archive lacks; only their range of the grid is read."""
        known = self.polls
        lacking = complete_polls(inputs.polls).join(known.select("poll_id"), "poll_id", "left_anti")
        new = materialize(lacking.select("feed_id", "poll_id", "polled_at"), "archive-new-polls")
        if not new.isEmpty():
            runs = add_polls(self.runs, known, new, inputs.with_polls(new).cells)
            self.store.commit({"runs": runs, "polls": known.unionByName(new)})

    def grid(self, chosen: DataFrame) -> DataFrame:
        return rebuild_grid(self.runs, self.polls, chosen)
