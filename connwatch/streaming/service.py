"""The detection service: train, save, then score and report until a query stops."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from connwatch.operators.model import (
    ForestParams,
    fit_detector,
    forest_summary,
    load_model,
    require_both_classes,
    save_model,
    score,
)
from connwatch.operators.partitioning import fit_parts, in_fixed_parts
from connwatch.operators.reports import accuracy_counts
from connwatch.operators.training import class_counts, parse_training_lines, training_rows
from connwatch.schemas import FEATURES, PREDICTION_SCHEMA, TOPIC_SCHEMA, TRAFFIC_TOPIC, TRAINING_COLUMNS
from connwatch.sources.store import path_exists
from connwatch.sources.tables import read_csv_lines
from connwatch.sources.topic import skipped_stream
from connwatch.streaming.restart import drain
from connwatch.streaming.retraining import model_in_use, use_model
from connwatch.streaming.scoring import (
    ACCURACY_SCHEMA,
    MESSAGE_ID,
    read_predictions,
    read_quarantine,
    start_accuracy,
    start_alerts,
    start_missed,
    start_quarantine,
    start_scoring,
)
from connwatch.streaming.sinks import read_latest, read_table
from connwatch.workspace import Layout

DRAIN = {"availableNow": True}


@dataclass
class TrainingResult:
    model: PipelineModel
    summary: dict = field(default_factory=dict)


def train_detector(lines: DataFrame, model_path: str | None = None,
                   params: ForestParams = ForestParams()) -> TrainingResult:
    """Parse training lines, check both classes occur, fit the forest and save it.

    The lines are parsed once into the feature columns and the label, kept in
    memory and on disk for the class check, the fit and the training accuracy.
    ``summary`` holds the tree count, rows used, attack rows, deepest tree and
    the share of training rows the model gets right. Lines with a ``line_id``
    are dealt by it into as many parts as their number asks for, which makes the
    model independent of how the input was split; lines of plain text files have
    none and are fitted in the splits they were read in.
    """
    parsed = parse_training_lines(lines).drop(*set(TRAINING_COLUMNS) - {*FEATURES})
    parsed = in_fixed_parts(parsed, fit_parts(lines.count())).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = class_counts(parsed).first()
        require_both_classes(counts)
        rows = training_rows(parsed)
        model = fit_detector(rows, params)
        if model_path:
            save_model(model, model_path)
        fit = accuracy_counts(score(model, rows)).first()
        summary = dict(forest_summary(model))
        summary.update(
            training_rows=int(fit["scored_rows"]),
            attack_rows=int(counts["attack_rows"]),
            training_accuracy=fit["accuracy"],
        )
    finally:
        parsed.unpersist()
    return TrainingResult(model, summary)


def wait_for(spark: SparkSession, path: str, query: StreamingQuery, timeout: float = 600.0) -> None:
    """Block until ``path`` exists (a sink has initialised), failing if ``query`` dies first."""
    deadline = time.monotonic() + timeout
    while not path_exists(spark, path):
        if not query.isActive:
            exc = query.exception()
            if exc is not None:
                raise exc
            return
        if time.monotonic() > deadline:
            raise TimeoutError(f"{path} did not appear within {timeout} s")
        time.sleep(0.2)


def start_service(spark: SparkSession, messages: DataFrame, model: PipelineModel, layout: Layout,
                  trigger: dict | None = None,
                  topic: str = TRAFFIC_TOPIC, dedupe: bool = False,
                  partition_by_date: bool = False) -> list[StreamingQuery]:
    """Start scoring, quarantine, alerts and running accuracy; return the four queries.

    The three followers read the prediction table, so they start once its
    commit log exists. Switch ``dedupe`` on for an archive that may hold a
    delivery twice; a broker never repeats an offset, and scoring then needs
    no shuffle and no state.
    ``partition_by_date`` lays the prediction and quarantine tables out by
    processing date.
    """
    scoring = start_scoring(messages, model, layout, trigger, topic, dedupe, partition_by_date)
    wait_for(spark, f"{layout.predictions}/_spark_metadata", scoring)
    return [
        scoring,
        start_quarantine(spark, layout, trigger, partition_by_date),
        start_alerts(spark, layout, trigger),
        start_accuracy(spark, layout, "table", trigger),
    ]


def await_any(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> StreamingQuery:
    """Wait until any of ``queries`` stops; raise its error if it failed, else return it.

    Polls the queries themselves rather than the session-wide termination
    record, so a query that stopped before the wait began, or queries of
    other jobs in the same session, cannot make the wait hang or wake early.
    """
    while True:
        for q in queries:
            if not q.isActive:
                exc = q.exception()
                if exc is not None:
                    raise exc
                return q
        time.sleep(poll_seconds)


def run_service(spark: SparkSession, lines: DataFrame, messages: DataFrame, layout: Layout,
                params: ForestParams = ForestParams(), trigger: dict | None = None,
                dedupe: bool = False,
                partition_by_date: bool = False) -> StreamingQuery:
    """Train and save the model, start the four queries and return when any of them stops."""
    train_detector(lines, layout.model, params)
    model = load_model(layout.model)
    return run_queries(start_service(spark, messages, model, layout, trigger, dedupe=dedupe,
                                     partition_by_date=partition_by_date))


def run_queries(queries: list[StreamingQuery]) -> StreamingQuery:
    """Wait until any of ``queries`` stops, then stop the others; raise its error if it failed."""
    try:
        return await_any(queries)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_until_consumed(spark: SparkSession, messages: DataFrame, model: PipelineModel,
                       layout: Layout, topic: str = TRAFFIC_TOPIC,
                       dedupe: bool = True, partition_by_date: bool = False) -> None:
    """Run the four queries together, as deployed, until everything available is consumed.

    The scorer stops by itself once it has processed every message available
    when it started; the followers run beside it and then process what it has
    committed. A query that fails on the way stops the others and raises its
    error at once.
    """
    scoring = start_scoring(messages, model, layout, DRAIN, topic, dedupe, partition_by_date)
    queries = [scoring]
    try:
        wait_for(spark, f"{layout.predictions}/_spark_metadata", scoring)
        queries += [
            start_quarantine(spark, layout, None, partition_by_date),
            start_alerts(spark, layout),
            start_accuracy(spark, layout),
        ]
        if await_any(queries) is not scoring:
            raise RuntimeError("a query stopped before the topic was consumed")
        for q in queries[1:]:
            q.processAllAvailable()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def drain_service(spark: SparkSession, messages: DataFrame, model: PipelineModel,
                  layout: Layout, topic: str = TRAFFIC_TOPIC, partition_by_date: bool = False,
                  dedupe: bool = True) -> None:
    """Run the four queries over everything available now, in dependency order.

    Scoring drains the topic first; the followers then drain the prediction
    table together. Used for bounded runs such as backfills and checks.
    """
    scoring = start_scoring(messages, model, layout, DRAIN, topic, dedupe,
                            partition_by_date)
    drain(scoring)
    drain_followers(spark, layout, partition_by_date)


def drain_followers(spark: SparkSession, layout: Layout, partition_by_date: bool = False) -> None:
    """Bring quarantine, alerts and running accuracy up to date with the prediction table."""
    followers = [
        start_quarantine(spark, layout, DRAIN, partition_by_date),
        start_alerts(spark, layout, DRAIN),
        start_accuracy(spark, layout, "table", DRAIN),
    ]
    for q in followers:
        drain(q)


def score_missed(spark: SparkSession, archive: str, layout: Layout, topic: str = TRAFFIC_TOPIC,
                 follow: bool = True) -> DataFrame:
    """Score the archived messages that a service started at ``latest`` skipped.

    They are scored with the service's model in use and become part of the
    prediction table; running this again adds nothing. Quarantine, alerts and
    running accuracy take them up too: here with ``follow``, or by themselves if
    the service is running, which needs ``follow`` off. Returns the added rows
    with their ``partition`` and ``offset``.
    """
    skipped, used = skipped_stream(spark, archive, layout.start), model_in_use(spark, layout)
    drain(start_missed(skipped, load_model(used.model if used else layout.model), layout, DRAIN, topic))
    if follow:
        drain_followers(spark, layout)
    ids = [f for f in TOPIC_SCHEMA.fields if f.name in MESSAGE_ID]
    return read_table(spark, layout.missed, T.StructType([*ids, *PREDICTION_SCHEMA.fields]))


def serve(spark: SparkSession, training: str, messages: DataFrame, layout: Layout,
          topic: str = TRAFFIC_TOPIC, until_consumed: bool = False, dedupe: bool = False, trigger: dict | None = None,
          keep_model: bool = False) -> DataFrame:
    """Train from CSV files, run the service until a query stops, and report its totals.

    With ``keep_model`` a service that has a model in use, such as a retrained one,
    goes on with it instead of training again.

    ``until_consumed`` ends it once everything that has arrived is scored. Started
    again on the same ``layout``, the service goes on where it stopped. One row:
    usable training rows, rows scanned and quarantined, and the running accuracy.
    """
    used = model_in_use(spark, layout) if keep_model else None
    if used is None:
        summary = train_detector(read_csv_lines(spark, training), layout.model).summary
        use_model(spark, layout, layout.model, summary["training_rows"])
        used = model_in_use(spark, layout)
    model = load_model(used.model)
    if until_consumed:
        run_until_consumed(spark, messages, model, layout, topic, dedupe)
    else:
        run_queries(start_service(spark, messages, model, layout, trigger, topic, dedupe))
    rows = F.lit(used.training_rows).cast("bigint").alias("training_rows")
    return service_totals(spark, layout).select(rows, "*")


def service_totals(spark: SparkSession, layout: Layout) -> DataFrame:
    """One row: rows scanned, rows quarantined and the last running accuracy."""
    scanned = read_predictions(spark, layout).agg(F.count(F.lit(1)))
    quarantined = read_quarantine(spark, layout).agg(F.count(F.lit(1)))
    acc = read_latest(spark, layout.accuracy, ACCURACY_SCHEMA).agg(F.max("live_accuracy"))
    return spark.range(1).select(
        scanned.scalar().alias("scanned"),
        quarantined.scalar().alias("quarantined"),
        acc.scalar().alias("live_accuracy"),
    )
