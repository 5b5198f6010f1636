"""Topic sources: a Kafka subscription or an archive of delivered messages.

Both give the Kafka source layout (``topic, partition, offset, key, value,
timestamp, timestamp_type``), so everything downstream is the same whether the
stream comes from a broker or from archived deliveries replayed from storage.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.schemas import TOPIC_SCHEMA, TRAFFIC_TOPIC
from connwatch.sources.store import path_exists

KAFKA_FORMAT = "kafka"


class ConnectorMissing(RuntimeError):
    """Raised when a Spark connector is not on the classpath."""


def kafka_options(bootstrap_servers: str, topic: str = TRAFFIC_TOPIC, starting: str = "latest",
                  fail_on_data_loss: bool = False,
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of a one-topic Kafka subscription.

    ``starting`` is ``latest`` (skip the backlog), ``earliest`` or Kafka's JSON
    offsets. Lost offsets do not stop the query unless ``fail_on_data_loss``.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": str(bool(fail_on_data_loss)).lower(),
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def missing_connector(exc: Exception) -> bool:
    """Whether ``exc`` says that the Kafka data source is not on the classpath."""
    text = str(exc)
    return "kafka" in text.lower() and ("DATA_SOURCE_NOT_FOUND" in text
                                        or "find data source" in text.lower())


def connector_error(exc: Exception) -> ConnectorMissing:
    return ConnectorMissing(
        "The Kafka connector (spark-sql-kafka) is not on the classpath; add it with "
        "--packages or spark.jars to use a live topic.")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = TRAFFIC_TOPIC,
                 starting: str = "latest", fail_on_data_loss: bool = False,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one Kafka topic as a stream, in the archive layout."""
    opts = kafka_options(bootstrap_servers, topic, starting, fail_on_data_loss,
                         max_offsets_per_trigger)
    try:
        raw = spark.readStream.format(KAFKA_FORMAT).options(**opts).load()
    except Exception as exc:
        if missing_connector(exc):
            raise connector_error(exc) from exc
        raise
    return raw.withColumnRenamed("timestampType", "timestamp_type").select(
        *[f.name for f in TOPIC_SCHEMA.fields])


LATEST_OFFSET = -1
EARLIEST_OFFSET = -2


def _start_offsets(archive: DataFrame, topic: str, starting: str) -> dict[int, int]:
    """The first offset to read of each partition that doesn't start at its beginning.

    ``starting`` is ``earliest``, ``latest`` or Kafka's JSON form
    ``{"topic": {"0": 23, "1": -1}}`` where -2 means earliest and -1 latest
    for that partition. "Latest" starts after the last offset archived when
    the query starts; partitions that appear later start at their beginning.
    """
    if starting == "latest":
        spec = None
    else:
        spec = {int(p): int(o) for p, o in json.loads(starting).get(topic, {}).items()}
    ends = {}
    if spec is None or LATEST_OFFSET in spec.values():
        # One small aggregate: one row per topic partition.
        rows = (archive.where(F.col("topic") == topic).groupBy("partition")
                .agg(F.max("offset").alias("o")).collect())
        ends = {int(r["partition"]): int(r["o"]) for r in rows}
    if spec is None:
        spec = {p: LATEST_OFFSET for p in ends}
    start = {}
    for p, o in spec.items():
        if o == LATEST_OFFSET:
            start[p] = ends.get(p, -1) + 1
        elif o >= 0:
            start[p] = o
    return start


def _kept_start_offsets(archive: DataFrame, topic: str, starting: str, position: str) -> dict[int, int]:
    """The start offsets stored at ``position``; worked out and stored there the first time."""
    spark = archive.sparkSession
    if not path_exists(spark, f"{position}/_SUCCESS"):
        start = json.dumps(_start_offsets(archive, topic, starting))
        spark.createDataFrame([(start,)], "start string").coalesce(1).write.mode("append").text(position)
    return _stored_start(spark, position)


def _stored_start(spark: SparkSession, position: str) -> dict[int, int]:
    return {int(p): o for p, o in json.loads(spark.read.text(position).first()[0]).items()}


def _at_or_after(start: dict[int, int]):
    """Predicate that keeps messages from the start offsets on."""
    pairs = []
    for p, o in sorted(start.items()):
        pairs += [F.lit(p), F.lit(o)]
    first = F.try_element_at(F.create_map(*pairs), F.col("partition")) if pairs else F.lit(None)
    return F.col("offset") >= F.coalesce(first, F.lit(0))


def _archive(spark: SparkSession, path: str, max_files_per_trigger: int | None, fail_on_data_loss: bool) -> DataFrame:
    reader = spark.readStream.schema(TOPIC_SCHEMA).option(
        "ignoreMissingFiles", str(not fail_on_data_loss).lower())
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def skipped_stream(spark: SparkSession, path: str, position: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The archived messages that an :func:`archive_stream` with this ``position`` skips.

    Both together read every message once. Nothing was skipped if the first
    start found no messages; without a stored start this raises ``ValueError``.
    """
    if not path_exists(spark, f"{position}/_SUCCESS"):
        raise ValueError(f"no start position is stored at {position}")
    read = _at_or_after(_stored_start(spark, position))
    return _archive(spark, path, max_files_per_trigger, False).where(~read)


def archive_stream(spark: SparkSession, path: str, topic: str = TRAFFIC_TOPIC,
                   starting: str = "earliest", max_files_per_trigger: int | None = None,
                   fail_on_data_loss: bool = False, position: str | None = None) -> DataFrame:
    """Replay archived deliveries (Parquet in the Kafka layout) as a stream.

    ``path`` is a folder or a glob. New files that land there are picked up as
    they arrive; ``max_files_per_trigger`` bounds a micro-batch. ``starting``
    works as for Kafka: ``earliest`` reads everything, ``latest`` skips what is
    archived when the query starts, and a JSON offsets object sets per-partition
    start offsets. A query that starts at ``latest`` and may be restarted needs a
    ``position``, a folder beside its checkpoint: the first start is stored there and
    holds from then on, so what arrives while the query is stopped is read too.
    As with Kafka's ``failOnDataLoss``, archive files removed
    before they are read are skipped unless ``fail_on_data_loss``.
    """
    stream = _archive(spark, path, max_files_per_trigger, fail_on_data_loss)
    if starting != "earliest":
        batch = spark.read.schema(TOPIC_SCHEMA).parquet(path)
        start = (_kept_start_offsets(batch, topic, starting, position) if position
                 else _start_offsets(batch, topic, starting))
        if start:
            stream = stream.where(_at_or_after(start))
    return stream
