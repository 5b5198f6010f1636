"""Bring stored predictions and the quarantine up to date with a newer model.

Each run writes both tables anew, as one version::

    <root>/rescored/<number>/predictions    every stored row with its new verdict, and the earlier one
    <root>/rescored/<number>/quarantine     the predicted attacks among them
    <root>/rescored/<number>/replaced       the streams' files whose rows the version holds

The last folder is written last, and a version counts once it is complete: readers
see both tables before the run or after it. Files that live scoring adds later
belong to the tables too, so it simply goes on. No run changes or removes files of
an earlier one, so reports that are still reading them finish undisturbed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.operators.model import score
from connwatch.operators.reports import attacks
from connwatch.schemas import PREDICTION_COLUMNS, PREDICTION_SCHEMA
from connwatch.sources.store import numbered
from connwatch.streaming.restart import drain
from connwatch.streaming.scoring import (
    file_names,
    read_predictions,
    read_quarantine,
    start_quarantine,
    streamed_predictions,
)
from connwatch.streaming.sinks import read_table
from connwatch.workspace import Layout

EARLIER = "earlier_prediction"
VERDICT = ("features", "rawPrediction", "probability", "prediction")


class ScoringRuns(RuntimeError):
    """Raised when predictions arrive while the stored ones are about to be replaced."""


def replaceable_files(spark: SparkSession, layout: Layout, partition_by_date: bool = False) -> list[str]:
    """The streams' files of both tables, once the quarantine has taken up every stored prediction."""
    before = file_names(streamed_predictions(spark, layout), layout)
    drain(start_quarantine(spark, layout, {"availableNow": True}, partition_by_date))
    if set(file_names(streamed_predictions(spark, layout), layout)) != set(before):
        raise ScoringRuns("predictions arrived meanwhile; stop the service, and start it again afterwards")
    return before + file_names(read_table(spark, layout.quarantine, PREDICTION_SCHEMA), layout)


def rescore_predictions(spark: SparkSession, layout: Layout, model: PipelineModel,
                        partition_by_date: bool = False) -> DataFrame:
    """Score every stored prediction again with ``model``, and release and add quarantine rows to match.

    Only the scores and the prediction change. The service must be stopped, and goes on
    with the same tables when it is started again; ``partition_by_date`` is as it was
    started with. Alerts, running accuracy and the live dashboard keep the verdicts
    as they were given.

    One row: stored predictions, quarantined rows before and after, rows that are newly
    quarantined or released, and right verdicts before and after. All are 0 for an empty
    table; a second run with the same model changes nothing.
    """
    replaced = replaceable_files(spark, layout, partition_by_date)
    stored, quarantined = read_predictions(spark, layout), read_quarantine(spark, layout)
    version = f"{layout.rescored}/{max(numbered(spark, layout.rescored), default=0) + 1}"

    again = score(model, stored.withColumn(EARLIER, F.col("prediction")).drop(*VERDICT)).select(*PREDICTION_COLUMNS, EARLIER)
    again.write.parquet(f"{version}/predictions")
    scored = spark.read.schema(again.schema).parquet(f"{version}/predictions")
    attacks(scored).select(*PREDICTION_COLUMNS).write.parquet(f"{version}/quarantine")
    before = quarantined.count()
    spark.createDataFrame([(x,) for x in replaced], "path string").coalesce(1).write.parquet(f"{version}/replaced")
    return rescoring_report(scored, before, read_quarantine(spark, layout).count())


def rescoring_report(scored: DataFrame, quarantined_before: int, quarantined_after: int) -> DataFrame:
    """Count what changed between the ``earlier_prediction`` and the ``prediction`` of scored rows."""
    earlier, now, label = F.col(EARLIER), F.col("prediction"), F.col("label")
    return scored.agg(
        F.count(F.lit(1)).alias("prediction_rows"),
        F.lit(quarantined_before).cast("bigint").alias("quarantined_before"),
        F.lit(quarantined_after).cast("bigint").alias("quarantined_after"),
        F.count_if((earlier == 0) & (now == 1)).alias("newly_quarantined"),
        F.count_if((earlier == 1) & (now == 0)).alias("released"),
        F.count_if(label == earlier).alias("correct_before"),
        F.count_if(label == now).alias("correct_after"),
    )
