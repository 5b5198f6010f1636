"""Replay capture files as topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from connwatch.operators.capture import capture_records, to_messages
from connwatch.schemas import LINE_SCHEMA, TRAFFIC_TOPIC
from connwatch.sources.topic import KAFKA_FORMAT, connector_error, missing_connector
from connwatch.streaming.sinks import start_table_sink


def capture_stream(spark: SparkSession, folder: str, fmt: str = "text",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch ``folder`` for capture files and stream their lines as ``line``.

    ``fmt="text"`` reads raw capture files; ``fmt="parquet"`` reads line
    tables (``line_id, file_name, line_no, line``) that keep each line's id.
    """
    reader = spark.readStream
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "text":
        return reader.text(folder).withColumnRenamed("value", "line")
    return reader.schema(LINE_SCHEMA).format(fmt).load(folder)


def replay_messages(lines: DataFrame, topic: str = TRAFFIC_TOPIC) -> DataFrame:
    """Usable capture lines as keyless JSON messages (batch or stream, no shuffle)."""
    return to_messages(capture_records(lines), topic)


def publish(messages: DataFrame, bootstrap_servers: str, topic: str = TRAFFIC_TOPIC) -> None:
    """Publish a batch of messages (``key``, ``value``) to a Kafka topic."""
    try:
        (messages.select("key", "value").write.format(KAFKA_FORMAT)
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
    except Exception as exc:
        if missing_connector(exc):
            raise connector_error(exc) from exc
        raise


def start_replay(lines: DataFrame, checkpoint: str, sink_path: str | None = None,
                 bootstrap_servers: str | None = None, topic: str = TRAFFIC_TOPIC,
                 trigger: dict | None = None) -> StreamingQuery:
    """Publish every usable capture line once, checkpointing the files already replayed.

    With ``bootstrap_servers`` the messages go to the Kafka topic; otherwise
    they are appended to the message table at ``sink_path`` (same columns).
    """
    messages = replay_messages(lines, topic)
    if bootstrap_servers:
        writer = (messages.select("topic", "key", "value").writeStream.format(KAFKA_FORMAT)
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("checkpointLocation", checkpoint))
        try:
            return (writer.trigger(**trigger) if trigger else writer).start()
        except Exception as exc:
            if missing_connector(exc):
                raise connector_error(exc) from exc
            raise
    return start_table_sink(messages, sink_path, checkpoint, trigger, "replay")
