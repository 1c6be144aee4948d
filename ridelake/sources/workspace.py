"""Where jobs put the tables they write and the state they checkpoint.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(readable and writable by every executor). A session without that setting gets
one only when it runs in local mode, as tests do; on a cluster the setting is
required, since a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if missing."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="ridelake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/ridelake/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint in the shared folder and return it.

    The rows are cached while the checkpoint is written, so the plan runs once
    (a reliable checkpoint otherwise computes its input twice); afterwards the
    cache is dropped and the result reads from the checkpoint files, with the
    lineage cut there. Partitioning is kept.
    """
    shared_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return it as read back.

    Spark knows the size of such a table. A join with it needs no shuffle of the
    other side while it is small enough to broadcast, and shuffles beyond that.
    """
    spark = df.sparkSession
    folder = run_dir(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
