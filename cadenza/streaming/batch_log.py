"""Append-only batch logs for streaming merges without a table format.

Each micro-batch writes its delta to ``<root>/batch_id=<n>/attempt=<uuid>``
and never touches earlier output.  Once all of it is written, a one-row commit
names the attempt; what a crash left half-written has none and is never read.
A batch replayed after a failure (Spark re-runs the last uncommitted batch with
the same input) writes a second, identical attempt; readers keep one committed
attempt per batch, so replays never count twice.  The current table is a merge over the log; :func:`compact` writes it
once as a plain snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table (one Parquet file or a folder of them) as a stream.

    The file source needs a folder, so the path is given as a glob matching
    exactly the table, with the tables folder as its base.
    """
    base = tables_dir.rstrip("/")
    schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    pattern = f"{base}/{name}.parq[u]et"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    attempt = f"a{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/batch_id={batch_id}/attempt={attempt}")
    commit = df.sparkSession.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def read_log(spark: SparkSession, root: str, schema: StructType | str,
             before: int | None = None) -> DataFrame:
    """All committed batches of a log (only those below ``before`` if given), one
    attempt per batch.  A log with no batches yet is an empty table."""
    try:
        commits = spark.read.parquet(f"{root}/commits")
        log = spark.read.option("basePath", root).parquet(f"{root}/batch_id=*/attempt=*")
    except AnalysisException:
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("batch_id", F.lit(0).cast("int"))
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return log.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def run_stream(stream: DataFrame, step, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None):
    """Start ``foreachBatch(step)`` with a checkpoint; with ``available_now``
    process everything present and stop."""
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def compact(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
