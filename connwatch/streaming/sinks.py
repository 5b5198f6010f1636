"""Checkpointed sinks shared by the streaming jobs."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from connwatch.sources.store import remove_folder

CONSOLE = "console"

# Partition column of date-partitioned tables: the processing date of the row.
DATE_COLUMN = "date"


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_starting = threading.Lock()


def start_stream(writer, spark: SparkSession, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that splits its shuffles and its state into no more parts than the session has cores.

    Micro-batches are small, and each part costs a task, a state file and often an output
    file in every one of them. A query takes the session's settings when it starts, so
    these are as before afterwards; a checkpoint keeps the number of parts it began with.
    """
    if trigger:
        writer = writer.trigger(**trigger)
    with _starting:
        before = spark.conf.get(SHUFFLE_PARTITIONS)
        spark.conf.set(SHUFFLE_PARTITIONS, min(int(before), spark.sparkContext.defaultParallelism))
        try:
            return writer.start()
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, before)


def start_table_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                     name: str | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once commits.

    The file sink records each committed batch in ``<path>/_spark_metadata``;
    readers that go through that log never see files of a batch that did not
    commit, and a restart on the same checkpoint neither repeats nor skips rows.
    ``partition_by`` lays the table out in one folder per value of those
    columns, so readers that filter on them skip the other folders.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return start_stream(writer, df.sparkSession, trigger)


def start_console_sink(df: DataFrame, checkpoint: str, mode: str = "append",
                       trigger: dict | None = None, name: str | None = None,
                       rows: int = 20) -> StreamingQuery:
    """Print each micro-batch with cells untruncated."""
    writer = (df.writeStream.format(CONSOLE).outputMode(mode).option("truncate", "false")
              .option("numRows", rows).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return start_stream(writer, df.sparkSession, trigger)


def start_result_log(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                     name: str | None = None, keep: int = 10) -> StreamingQuery:
    """Keep a small complete-mode result (such as a one-row aggregate) as a log table.

    After every micro-batch the whole result goes into a folder of ``path`` named
    for the batch id; the latest batch holds the current result. Of the folders that
    this query has written since it started, the last ``keep`` stay. A batch re-run after
    a failure writes the same values under the same id, so readers that take
    the highest id see a consistent answer.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id}"
        batch.write.mode("append").parquet(folder)
        written.append(folder)
        if len(written) > keep:
            remove_folder(batch.sparkSession, written.pop(0))

    writer = df.writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return start_stream(writer, df.sparkSession, trigger)


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the highest batch id in a result log (empty when there are none)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    try:
        log = spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    last = log.agg(F.max("batch_id").alias("b"))
    # A batch re-run after a failure may have logged the same rows twice.
    return log.where(F.col("batch_id") == last.scalar()).select(*schema.fieldNames()).distinct()


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by a streaming file sink, read through its commit log.

    Returns exactly the columns of ``schema``, whether or not the table is
    partitioned.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_days(spark: SparkSession, path: str, schema: T.StructType, first, last) -> DataFrame:
    """Rows of a date-partitioned sink table from ``first`` to ``last`` (dates, inclusive).

    The filter is on the partition column, so only those days' folders are
    listed and read.
    """
    with_date = T.StructType(list(schema.fields) + [T.StructField(DATE_COLUMN, T.DateType(), True)])
    rows = spark.read.schema(with_date).parquet(path)
    in_range = (F.col(DATE_COLUMN) >= F.lit(first).cast("date")) & (
        F.col(DATE_COLUMN) <= F.lit(last).cast("date"))
    return rows.where(in_range).select(*schema.fieldNames())


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, metadata: tuple[str, ...] = ()) -> DataFrame:
    """Follow a table written by a streaming file sink; only committed files are read.

    ``metadata`` names fields of Spark's ``_metadata`` to add, such as ``file_path``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path).select(*schema.fieldNames(), *(f"_metadata.{x}" for x in metadata))
