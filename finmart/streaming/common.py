"""Shared pieces of the streaming loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from finmart.schemas import SOURCES


def file_stream(spark: SparkSession, landing_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of one table landing under ``landing_dir``, read with the table's
    declared schema. Each file is read whole, in one micro-batch."""
    reader = (spark.readStream.schema(SOURCES[table]).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def run_available(stream: DataFrame, handler, checkpoint_dir: str,
                  name: str | None = None) -> StreamingQuery:
    """Process everything that has landed, then stop; resumes from ``checkpoint_dir``.

    The checkpoint records which files each micro-batch holds before the batch runs, so a
    batch interrupted by a stop or a lost executor is replayed with the same files, and a
    committed batch is never run again."""
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint_dir)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    return q
