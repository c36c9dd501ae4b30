"""Session settings the jobs rely on, and lineage cutting."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings: adaptive execution re-plans joins from measured sizes
# (a side is broadcast only when its shuffle output is measured small) and
# splits skewed partitions, which matters because one workbook or chat may hold
# a large share of all rows.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs expect; values already set are kept."""
    for key, value in ADAPTIVE_SETTINGS.items():
        if key == "spark.sql.session.timeZone":
            spark.conf.set(key, value)
            continue
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only when
    neither is set and the session runs in local mode, as in tests, a folder
    under the system temporary directory is chosen and registered; on a cluster
    a machine-local folder would not survive the loss of an executor, so an
    unset checkpoint folder is an error there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage that every executor shares")
        configured = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"gridwatch-checkpoints-{uuid.uuid4().hex[:8]}")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()`` (the files survive executor loss),
    but the result stays columnar, so later reads prune columns and push
    filters down.  Use it for an intermediate that several branches of a job
    read, so the work behind it runs once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/gridwatch-tables/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder; see ``materialize``."""
    return materialize(df, "lineage")
