"""Intermediate tables of multi-step operators, kept where every executor can read them.

Steps that are used more than once, or whose lineage would grow with every loop, are written
as Parquet below the folder the session names in ``spark.checkpoint.dir`` and read back. Such
a table survives the loss of executors. Folders are new for each run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """A new path below the session's checkpoint folder.

    A session without such a setting (a local one) gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not root:
        context.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='corpus-')}")
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def settle(df: DataFrame) -> DataFrame:
    """Write a frame to the shared folder and return the written table."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
