"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Jobs treat every event time as UTC.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which the feed's times assume."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and sink outputs of the bundled jobs
    live below it, so that every executor and a restarted driver see them.
    A session that does not set it uses a folder in the SQL warehouse, which
    all executors reach too.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder, its lineage cut there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` computed once for the actions inside; a block lost with its executor is computed again."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/quotelake/{job}-{uuid.uuid4().hex[:12]}"
