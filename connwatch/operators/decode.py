"""Topic messages: keep one topic, decode payloads, drop incomplete records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.functions.messages import decode_traffic_fields, json_scalar_text, payload_text
from connwatch.operators.partitioning import first_deliveries, local_distinct
from connwatch.operators.training import typed_token_sql
from connwatch.schemas import (
    DECODED_SCHEMA,
    FEATURES,
    MEASUREMENTS,
    RECORD_WIRE_SCHEMA,
    TEXT_MEASUREMENTS,
    TRAFFIC_TOPIC,
)


def subscribe(messages: DataFrame, topic: str = TRAFFIC_TOPIC, dedupe: bool = True) -> DataFrame:
    """Messages of one topic, each (partition, offset) once.

    A broker never hands out the same offset twice within one query, but an
    archive of deliveries may hold repeats; ``dedupe`` removes them. Rows that
    share partition and offset are copies, identical in every column, so a
    batch keeps distinct rows (a hash aggregate, combined map-side) and a
    stream keeps one state entry per (partition, offset), spread over the
    shuffle partitions by hash.
    """
    one_topic = messages.where(F.col("topic") == F.lit(topic))
    if not dedupe:
        return one_topic
    if one_topic.isStreaming:
        return one_topic.dropDuplicates(["partition", "offset"])
    return one_topic.distinct()


def decode_fields(messages: DataFrame, keep: list[str], schema: T.StructType = DECODED_SCHEMA) -> DataFrame:
    """The ``keep`` columns and the payload's fields; all null for a payload that can't be read.

    The payload is parsed once per row: the decode runs in a generator so that later
    filters cannot be pushed beneath it and repeat the parse.
    """
    wire = messages.select(
        *keep, F.inline(F.array(decode_traffic_fields(payload_text(F.col("value")), schema)))
    )
    return wire.withColumns(
        {c: json_scalar_text(F.col(c)) for c in schema.fieldNames() if c in TEXT_MEASUREMENTS})


def decode_messages(messages: DataFrame, keep: list[str] | None = None,
                    features: list[str] = FEATURES, schema: T.StructType = DECODED_SCHEMA) -> DataFrame:
    """Decode payloads into the fields of ``schema`` and drop rows missing a feature.

    ``keep`` lists message columns to carry along (``partition`` and
    ``offset`` by default).
    """
    if keep is None:
        keep = ["partition", "offset"]
    return decode_fields(messages, keep, schema).dropna(subset=features)


def decoded_traffic(messages: DataFrame, topic: str = TRAFFIC_TOPIC, dedupe: bool = True,
                    features: list[str] = FEATURES, keep: list[str] | None = None,
                    schema: T.StructType = DECODED_SCHEMA) -> DataFrame:
    """Traffic messages decoded into ``partition, offset`` and the fields of ``schema``, each offset once.

    Payloads are decoded where they are read, and only the small decoded rows
    are shuffled for the de-duplication. Copies of a delivery are identical,
    so their decoded rows are too: a batch keeps distinct rows (a hash
    aggregate on fixed keys, combined map-side); a stream first drops copies
    within each input batch where they are read, then those whose offset the
    state store has seen, at one bit for each.

    ``keep`` works as in :func:`decode_messages` and must hold ``partition`` and ``offset``.

    Switch ``dedupe`` off for a broker, which never repeats an offset; scoring then
    needs no shuffle and no state.
    """
    topic_rows = messages.where(F.col("topic") == F.lit(topic))
    decoded = decode_messages(topic_rows, keep, features, schema)
    return each_once(decoded) if dedupe else decoded


def each_once(decoded: DataFrame) -> DataFrame:
    """Rows of one topic without copies of a delivery, which are equal in every column."""
    if not decoded.isStreaming:
        return decoded.distinct()
    return first_deliveries(local_distinct(decoded))


def traffic_records(messages: DataFrame, topic: str = TRAFFIC_TOPIC, dedupe: bool = True) -> DataFrame:
    """Every traffic message with its 41 typed measurements and ``label``, usable or not.

    ``usable`` is false for messages that lack a feature or can't be read at all;
    these keep their bytes in ``value``, which is null for all others. A measurement
    other than the features and texts takes a JSON number or string that reads as in a
    training line, and is null otherwise.
    """
    keep = ["partition", "offset", "timestamp", "value"]
    wire = decode_fields(messages.where(F.col("topic") == F.lit(topic)), keep, RECORD_WIRE_SCHEMA)
    usable = " AND ".join(f"`{c}` IS NOT NULL" for c in FEATURES)
    typed = [f"`{c}`" if c in FEATURES or c in TEXT_MEASUREMENTS else f"{typed_token_sql(c, f'`{c}`')} AS `{c}`"
             for c in MEASUREMENTS]
    records = wire.selectExpr(
        "partition", "offset", "timestamp", *typed, "label",
        f"CASE WHEN NOT ({usable}) THEN value END AS value", f"{usable} AS usable")
    return each_once(records) if dedupe else records


def decode_outcomes(messages: DataFrame, topic: str = TRAFFIC_TOPIC,
                    features: list[str] = FEATURES) -> DataFrame:
    """One row: distinct messages, traffic messages, decoded rows and dropped rows.

    Messages are counted once per (topic, partition, offset), all topics
    included; only traffic messages are decoded, before the shuffle, so the
    de-duplication moves small fixed rows rather than payloads.
    """
    is_traffic = F.col("topic") == F.lit(topic)
    decoded = messages.select(
        "topic", "partition", "offset",
        F.inline(F.array(decode_traffic_fields(F.when(is_traffic, payload_text(F.col("value")))))),
    ).drop("protocol_type", "label")
    complete = F.col("topic") == F.lit(topic)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    flags = decoded.select(
        "topic", "partition", "offset",
        (F.col("topic") == F.lit(topic)).alias("is_traffic"), complete.alias("complete"),
    ).distinct()
    counts = flags.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("is_traffic")).alias("traffic_messages"),
        F.count_if(F.col("complete")).alias("decoded_rows"),
    )
    return counts.withColumn("dropped_rows", F.col("traffic_messages") - F.col("decoded_rows"))
