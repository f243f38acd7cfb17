"""Session helpers: shared work folders and checkpointing.

On a cluster, `spark.checkpoint.dir` names a folder every executor can
reach; job outputs that must outlive a task (checkpoints, staged tables,
stream state) go below it. Only when the session names none, as in a local
run, is a fresh local folder taken instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of `purpose` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet below the checkpoint folder and return the written copy."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` reliably in the checkpoint folder and return the copy.

    Used where a result is read several times and must be identical each
    time, or where a long lineage would be replayed after a lost executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
