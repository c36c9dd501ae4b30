"""Committing jobs: the next poll of every feed, state replacement and delivery.

These jobs write, under a work folder.  If a job dies before its version's marker is written, readers keep seeing the
previous version, so a failed load leaves the state untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..functions.presets import WatchConfig
from ..operators import delivery as D
from ..session import checkpoint_root, configure
from ..sources.store import VersionedStore
from ..sources.tables import Inputs
from .service import DECISION_SCHEMA, PollService
from .watch import WatchJob

NEXT_STATE_COLUMNS = ["feed_id", "row_key", "sheet_name", "row_number", "sheet_order", "last_seen_at", "command"]


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs inside the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/gridwatch-{name}-{uuid.uuid4().hex[:12]}"


def process_poll(
    spark: SparkSession,
    folder: str,
    work: str | None = None,
    transport: D.Transport | None = None,
    config: WatchConfig | None = None,
) -> DataFrame:
    """Run each feed's next complete poll end to end, commit its results, and return its decisions.

    The first run in a ``work`` folder takes each feed's first poll and the state given as input; every later one goes
    on from what the last run committed, and repeats it if it crashed.  Without a transport, delivery replays the
    outcomes recorded in the send log.  When no poll is left, the decisions of the last run are returned.
    """
    configure(spark)
    service = PollService(spark, work or new_work_folder(spark, "poll"), config, transport)
    job = WatchJob(Inputs(spark, folder), service.config)
    service.run_next(job.for_polls(service.next_polls(job.inputs)), reports=True)
    decided = service.store.read("decisions", DECISION_SCHEMA)
    return spark.createDataFrame([], DECISION_SCHEMA) if decided is None else decided


def resume_polls(
    spark: SparkSession,
    folder: str,
    work: str | None = None,
    transport: D.Transport | None = None,
    config: WatchConfig | None = None,
) -> DataFrame:
    """Run the poll job until no poll is left, and return the stored snapshot.

    The rows of all waiting polls are read once; each run then takes the next poll of every feed.
    """
    configure(spark)
    service = PollService(spark, work or new_work_folder(spark, "resume"), config, transport)
    job = WatchJob(Inputs(spark, folder), service.config)
    while service.run_next(job):
        pass
    return service.state(job.inputs)


def replace_state(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Commit the state after each feed's first complete poll as a new version and read it back."""
    configure(spark)
    work = work or new_work_folder(spark, "state")
    job = WatchJob(Inputs(spark, folder)).for_first_polls()
    run = job.first_run_delivered
    store = VersionedStore(spark, f"{work}/state")
    store.commit({"state": job.next_state(run).select(*NEXT_STATE_COLUMNS), "feed_meta": job.next_feed_meta(run)})
    cols = ", ".join(
        f"{c} {t}"
        for c, t in (
            ("feed_id", "bigint"), ("row_key", "string"), ("sheet_name", "string"), ("row_number", "bigint"),
            ("sheet_order", "bigint"), ("last_seen_at", "timestamp"), ("command", "string"),
        )
    )
    return store.read("state", cols)


def deliver_outbox(
    spark: SparkSession, folder: str, work: str | None = None, transport: D.Transport | None = None
) -> DataFrame:
    """Deliver the first poll's outbox and return the receipts written.

    Without a transport, the outcomes recorded in the send log are replayed.  A run repeated with the same ``work`` after a
    crash sends only what has no answer yet.
    """
    configure(spark)
    work = work or new_work_folder(spark, "delivery")
    job = WatchJob(Inputs(spark, folder)).for_first_polls()
    outbox = job.outbox(job.first_run)
    if transport is None:
        receipts = D.deliver_outbox(D.recorded_outcomes(outbox, job.inputs.send_log), D.RecordedTransport())
    else:
        receipts = D.deliver_outbox(outbox, transport, log=f"{work}/answers")
    receipts.write.mode("errorifexists").parquet(f"{work}/receipts")
    return spark.read.parquet(f"{work}/receipts")
