"""Score the traffic topic and fan the results out to quarantine, alerts and reports.

Scoring runs once, into the prediction table. Quarantine, alerts, accuracy and
the dashboard follow that table as streams of their own, so every output sees
the same rows with the same timestamps, including after restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from connwatch.operators.decode import decoded_traffic
from connwatch.operators.model import score
from connwatch.operators.reports import accuracy, attacks, traffic_counters, with_status
from connwatch.schemas import PREDICTION_COLUMNS, PREDICTION_SCHEMA, TRAFFIC_TOPIC
from connwatch.sources.store import literal_path, make_folder, numbered, path_exists, relative_path
from connwatch.streaming.sinks import (
    CONSOLE,
    DATE_COLUMN,
    read_table,
    start_console_sink,
    start_result_log,
    start_table_sink,
    table_stream,
)
from connwatch.workspace import Layout

ACCURACY_SCHEMA = T.StructType([T.StructField("live_accuracy", T.DoubleType(), True)])
DASHBOARD_SCHEMA = T.StructType([
    T.StructField("traffic_scanned", T.LongType(), True),
    T.StructField("blocked_threats", T.LongType(), True),
    T.StructField("status", T.StringType(), True),
])
# The columns that identify a message of a topic.
MESSAGE_ID = ("partition", "offset")
DEFAULT_REFRESH = "3 seconds"


def scored_stream(messages: DataFrame, model: PipelineModel, topic: str = TRAFFIC_TOPIC,
                  dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode, stamp and score topic messages (batch or stream).

    Messages of ``topic`` are decoded into the five fields, rows missing a
    feature are dropped, every row gets the processing time of its
    micro-batch, and the model adds its scores. Returns the prediction-table
    columns, after those of ``partition`` and ``offset`` that ``keep`` names.
    """
    decoded = decoded_traffic(messages, topic, dedupe)
    stamped = decoded.withColumn("timestamp", F.current_timestamp())
    return score(model, stamped).select(*keep, *PREDICTION_COLUMNS)


def _by_date(rows: DataFrame, partition_by_date: bool):
    if not partition_by_date:
        return rows, None
    return rows.withColumn(DATE_COLUMN, F.to_date("timestamp")), [DATE_COLUMN]


def start_scoring(messages: DataFrame, model: PipelineModel, layout: Layout,
                  trigger: dict | None = None, topic: str = TRAFFIC_TOPIC,
                  dedupe: bool = True, partition_by_date: bool = False) -> StreamingQuery:
    """Append every scored message to the prediction table.

    ``partition_by_date`` keeps one folder per processing date, so retention
    and date-range reports touch only the days they need.
    """
    rows, parts = _by_date(scored_stream(messages, model, topic, dedupe),
                           partition_by_date)
    return start_table_sink(rows, layout.predictions, layout.checkpoint("predictions"), trigger,
                            "predictions", parts)


def start_missed(messages: DataFrame, model: PipelineModel, layout: Layout,
                 trigger: dict | None = None, topic: str = TRAFFIC_TOPIC,
                 dedupe: bool = True) -> StreamingQuery:
    """Add the scored ``messages``, which live scoring skipped, to the prediction table.

    They go to a part of the table that has a commit log of its own, so that live
    scoring can go on meanwhile, and carry their ``partition`` and ``offset``.
    """
    rows = scored_stream(messages, model, topic, dedupe, MESSAGE_ID)
    return start_table_sink(rows, layout.missed, layout.checkpoint("missed"), trigger, "missed")


def read_files(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """The scored rows of some files, named as seen from ``folder``."""
    if not paths:
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return spark.read.schema(PREDICTION_SCHEMA).parquet(*(literal_path(f"{folder}/{x}") for x in paths))


def streamed_predictions(spark: SparkSession, layout: Layout) -> DataFrame:
    """The committed rows that scoring has stored, those added for missed messages included."""
    live = read_table(spark, layout.predictions, PREDICTION_SCHEMA)
    if not path_exists(spark, layout.missed):
        return live
    return live.unionByName(read_table(spark, layout.missed, PREDICTION_SCHEMA))


def file_names(rows: DataFrame, layout: Layout) -> list[str]:
    """The files that ``rows`` are read from, as seen from the layout's root."""
    return [relative_path(x, layout.root) for x in rows.inputFiles()]


def _current_rows(spark: SparkSession, layout: Layout, table: str, streamed: DataFrame) -> DataFrame:
    """``table`` of the latest rescored version, and those files of the ``streamed`` rows that were added since."""
    version = next((f"{layout.rescored}/{n}" for n in numbered(spark, layout.rescored)
                    if path_exists(spark, f"{layout.rescored}/{n}/replaced/_SUCCESS")), None)
    if version is None:
        return streamed
    replaced = {r.path for r in spark.read.schema("path string").parquet(f"{version}/replaced").collect()}
    added = [x for x in file_names(streamed, layout) if x not in replaced]
    return read_table(spark, f"{version}/{table}", PREDICTION_SCHEMA).unionByName(read_files(spark, layout.root, added))


def read_predictions(spark: SparkSession, layout: Layout) -> DataFrame:
    """The prediction table: its committed rows, those added for missed messages included.

    Rows that were scored again have the verdicts of the newer model.
    """
    return _current_rows(spark, layout, "predictions", streamed_predictions(spark, layout))


def read_quarantine(spark: SparkSession, layout: Layout) -> DataFrame:
    """The quarantine table: the predicted attacks, as of the same models as the prediction table."""
    return _current_rows(spark, layout, "quarantine", read_table(spark, layout.quarantine, PREDICTION_SCHEMA))


def prediction_stream(spark: SparkSession, layout: Layout,
                      max_files_per_trigger: int | None = None, metadata: tuple[str, ...] = ()) -> DataFrame:
    """Follow the rows that scoring adds to the prediction table, with the verdicts that it gives them."""
    make_folder(spark, layout.missed)
    live, missed = (table_stream(spark, path, PREDICTION_SCHEMA, max_files_per_trigger, metadata)
                    for path in (layout.predictions, layout.missed))
    return live.unionByName(missed)


def start_quarantine(spark: SparkSession, layout: Layout, trigger: dict | None = None,
                     partition_by_date: bool = False) -> StreamingQuery:
    """Append every predicted attack, unchanged, to the quarantine table."""
    rows, parts = _by_date(attacks(prediction_stream(spark, layout)), partition_by_date)
    return start_table_sink(rows, layout.quarantine, layout.checkpoint("quarantine"), trigger,
                            "quarantine", parts)


def start_alerts(spark: SparkSession, layout: Layout, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch of predicted attacks, every one of them, to the alert table."""
    rows = attacks(prediction_stream(spark, layout))
    return start_table_sink(rows, layout.alerts, layout.checkpoint("alerts"), trigger, "alerts")


def start_accuracy(spark: SparkSession, layout: Layout, sink: str = "table",
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep the running accuracy of all scored rows, re-emitted after each batch.

    The state is one partial aggregate (a sum and a count) in the checkpoint,
    so a restart continues the running value instead of resetting it.
    """
    result = accuracy(prediction_stream(spark, layout))
    if sink == CONSOLE:
        return start_console_sink(result, layout.checkpoint("accuracy"), "complete", trigger,
                                  "accuracy")
    return start_result_log(result, layout.accuracy, layout.checkpoint("accuracy"), trigger,
                            "accuracy")


def start_dashboard(spark: SparkSession, layout: Layout, refresh: str | None = DEFAULT_REFRESH,
                    trigger: dict | None = None, out: Layout | None = None) -> StreamingQuery:
    """Keep traffic scanned, blocked threats and status current over the whole table.

    Runs on a ``refresh`` timer unless ``trigger`` is given. The report and its
    checkpoint go under ``out`` (default: ``layout``), so several dashboards
    can follow one prediction table.
    """
    out = out or layout
    counters = with_status(traffic_counters(prediction_stream(spark, layout)))
    trig = trigger if trigger is not None else ({"processingTime": refresh} if refresh else None)
    return start_result_log(counters, out.dashboard, out.checkpoint("dashboard"), trig,
                            "dashboard")
