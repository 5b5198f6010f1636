"""An archive of all traffic messages with their measurements, for training and study.

One stream writes the usable messages and the rejected ones into one table, so each
batch commits both at once and no message is ever in neither or in both::

    <traffic>/usable=true/date=<day>/...     typed measurements
    <traffic>/usable=false/date=<day>/...    bytes that can't be used, as they came

``read_archive`` and ``read_rejects`` read the two sides; each opens only its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from connwatch.functions.dates import utc_date
from connwatch.operators.decode import traffic_records
from connwatch.schemas import RECORD_SCHEMA, REJECT_SCHEMA, TRAFFIC_TOPIC
from connwatch.streaming.sinks import DATE_COLUMN, start_table_sink
from connwatch.workspace import Layout

USABLE = "usable"


def start_archive(messages: DataFrame, layout: Layout, trigger: dict | None = None,
                  topic: str = TRAFFIC_TOPIC, dedupe: bool = True) -> StreamingQuery:
    """Append every message of ``topic`` to the archive, by the UTC date of its own timestamp."""
    rows = traffic_records(messages, topic, dedupe).withColumn(DATE_COLUMN, utc_date(F.col("timestamp")))
    return start_table_sink(rows, layout.traffic, layout.checkpoint("traffic"), trigger, "traffic",
                            [USABLE, DATE_COLUMN])


def _read(spark: SparkSession, layout: Layout, usable: bool, schema: T.StructType,
          first: dt.date | str | None, last: dt.date | str | None) -> DataFrame:
    stored = T.StructType([
        *schema.fields, T.StructField(USABLE, T.BooleanType()), T.StructField(DATE_COLUMN, T.DateType())])
    rows = spark.read.schema(stored).parquet(layout.traffic).where(F.col(USABLE) == F.lit(usable))
    if first is not None:
        rows = rows.where(F.col(DATE_COLUMN) >= F.lit(first).cast("date"))
    if last is not None:
        rows = rows.where(F.col(DATE_COLUMN) <= F.lit(last).cast("date"))
    return rows.select(*schema.fieldNames())


def read_archive(spark: SparkSession, layout: Layout, first: dt.date | str | None = None,
                 last: dt.date | str | None = None) -> DataFrame:
    """The usable messages, all or those of the UTC dates from ``first`` to ``last``."""
    return _read(spark, layout, True, RECORD_SCHEMA, first, last)


def read_rejects(spark: SparkSession, layout: Layout, first: dt.date | str | None = None,
                 last: dt.date | str | None = None) -> DataFrame:
    """The messages that can't be used, with their bytes; dates as in :func:`read_archive`."""
    return _read(spark, layout, False, REJECT_SCHEMA, first, last)
