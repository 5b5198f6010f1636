"""Teach the detector from labelled live traffic, and put the new model into use only if it is better.

Each model that came into use leaves a record; the latest names the one to score with::

    <root>/models/rf-model                   learned from the training lines
    <root>/models/rf-model-retrained-<id>    learned from these and from live traffic
    <root>/models/in-use/<number>            a model's path and the rows it learned from
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from connwatch.functions.dates import utc_date
from connwatch.operators.decode import decoded_traffic
from connwatch.operators.model import ForestParams, fit_detector, load_model, save_model, score
from connwatch.operators.partitioning import fit_parts, in_fixed_parts
from connwatch.operators.reports import detection_counts
from connwatch.operators.training import parse_training_lines, training_rows
from connwatch.schemas import FEATURES, TRAFFIC_TOPIC
from connwatch.sources.store import numbered, path_exists
from connwatch.workspace import Layout, new_root

IN_USE = "model string, training_rows bigint"
COMPARED = ("model string, training_rows bigint, scored_rows bigint, attack_rows bigint, "
            "detected_attacks bigint, false_alarms bigint, in_use boolean")


def use_model(spark: SparkSession, layout: Layout, path: str, rows: int) -> None:
    """Record that scoring should load the model at ``path``, which learned from so many rows, from now on."""
    number = max(numbered(spark, layout.in_use), default=0) + 1
    spark.createDataFrame([(path, rows)], IN_USE).coalesce(1).write.parquet(f"{layout.in_use}/{number}")


def model_in_use(spark: SparkSession, layout: Layout) -> Row | None:
    """``model`` and ``training_rows`` of the latest complete record; none if there is no record."""
    for number in numbered(spark, layout.in_use):
        if path_exists(spark, f"{layout.in_use}/{number}/_SUCCESS"):
            return spark.read.schema(IN_USE).parquet(f"{layout.in_use}/{number}").first()
    return None


def labelled_traffic(messages: DataFrame, topic: str = TRAFFIC_TOPIC) -> DataFrame:
    """Usable messages labelled 0 or 1: ``date`` (UTC, of their own timestamp), ``line_id``, features and label."""
    decoded = decoded_traffic(messages, topic, keep=["partition", "offset", "timestamp"])
    return decoded.where(F.col("label").isin(0, 1)).select(
        utc_date(F.col("timestamp")).alias("date"), F.xxhash64("partition", "offset").alias("line_id"),
        *FEATURES, "label")


def stored_labelled_traffic(messages: DataFrame, topic: str = TRAFFIC_TOPIC) -> DataFrame:
    """:func:`labelled_traffic`, decoded once and read back from the shared folder."""
    spark = messages.sparkSession
    stored = f"{new_root(spark, 'labelled')}/traffic"
    labelled_traffic(messages, topic).write.parquet(stored)
    return spark.read.parquet(stored)


def latest_date(labelled: DataFrame) -> Column:
    """The latest date that has labelled traffic; null without any."""
    return F.lit(labelled.agg(F.max("date")).first()[0]).cast("date")


def teach(lines: DataFrame, labelled: DataFrame, layout: Layout,
          params: ForestParams = ForestParams()) -> tuple[str, int]:
    """Fit a model on the training lines and on the labelled traffic before its latest date.

    It is saved beside the current one. Returns its path and the rows it learned from.
    """
    known = training_rows(parse_training_lines(lines))
    older = labelled.where(F.col("date") < latest_date(labelled))
    rows = known.unionByName(older.select(*known.columns))
    rows = in_fixed_parts(rows, fit_parts(lines.count() + labelled.count())).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        path, taught = f"{layout.model}-retrained-{uuid.uuid4().hex[:12]}", rows.count()
        save_model(fit_detector(rows, params), path)
    finally:
        rows.unpersist()
    return path, taught


def retrain(spark: SparkSession, lines: DataFrame, messages: DataFrame, layout: Layout,
            params: ForestParams = ForestParams(), topic: str = TRAFFIC_TOPIC) -> DataFrame:
    """Fit a model on the training lines and older labelled traffic, and compare it with the one in use.

    Both judge the labelled messages of the latest date, which neither has learned
    from here. The new model is saved beside the current one, and comes into use if
    it gives more right verdicts. One row for each model, with what it was taught and
    how it judged; without labelled messages the current model stays.
    """
    current = model_in_use(spark, layout)
    labelled = stored_labelled_traffic(messages, topic)
    path, taught = teach(lines, labelled, layout, params)
    test = labelled.where(F.col("date") == latest_date(labelled))
    old, new = (detection_counts(score(load_model(p), test)).first() for p in (current.model, path))
    better = _right(new) > _right(old)
    if better:
        use_model(spark, layout, path, taught)
    return spark.createDataFrame([("current", current.training_rows, *old, not better),
                                  ("retrained", taught, *new, better)], COMPARED)


def _right(counts: Row) -> int:
    """Right verdicts: attacks detected, and normal rows without an alarm."""
    return counts.detected_attacks + counts.scored_rows - counts.attack_rows - counts.false_alarms
