"""Named jobs: training, replay, decoding, scoring, streaming outputs and storage reports."""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.functions.dates import utc_date
from connwatch.operators import capture, decode, drift, files, reports, training
from connwatch.operators.model import (
    DEFAULT_SEED,
    ForestParams,
    build_full_pipeline,
    load_model,
    save_model,
    score,
)
from connwatch.operators.partitioning import fit_parts, in_fixed_parts
from connwatch.schemas import (
    DECODED_SCHEMA,
    FEATURES,
    LINE_SCHEMA,
    LISTING_SCHEMA,
    MEASUREMENTS,
    PREDICTION_SCHEMA,
    TOPIC_SCHEMA,
)
from connwatch.sources.store import fingerprint, is_file, make_folder
from connwatch.sources.tables import read_table, table_path
from connwatch.sources.topic import archive_stream
from connwatch.streaming.archive import read_archive, start_archive
from connwatch.streaming.replay import start_replay
from connwatch.streaming.rescoring import rescore_predictions as rescore
from connwatch.streaming.retraining import retrain, stored_labelled_traffic, teach, use_model
from connwatch.streaming.restart import drain, stop_after_commits
from connwatch.streaming.scoring import (
    ACCURACY_SCHEMA,
    DASHBOARD_SCHEMA,
    read_predictions,
    read_quarantine,
    start_dashboard,
    start_quarantine,
    start_scoring,
)
from connwatch.streaming.service import (
    DRAIN,
    drain_service,
    run_until_consumed,
    service_totals,
    train_detector,
    wait_for,
)
from connwatch.streaming.sinks import (
    read_latest,
    read_table as read_sink_table,
    start_result_log,
    start_table_sink,
)
from connwatch.workspace import Layout, new_root

TRAIN_LINES = "train_lines"
REPLAY_LINES = "replay_lines"
TOPIC_MESSAGES = "topic_messages"
TOPIC_FEED = "topic_feed"
STORE_OBJECTS = "store_objects"

HOURLY_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType(), True),
    *[T.StructField(c, T.LongType(), True)
      for c in ("traffic_scanned", "labelled_attacks", "blocked_threats", "correct_rows")],
])

# The scorer's fields and the service a connection went to.
SERVICE_SCHEMA = T.StructType([*DECODED_SCHEMA.fields, T.StructField("service", T.StringType(), True)])

ATTACK_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType(), True),
    *(SERVICE_SCHEMA[c] for c in ("protocol_type", "service", "src_bytes", "dst_bytes")),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a glob matching it.

    A file stream watches a folder (or glob) for new files; pointing it at one
    file fails, so the file is named through a one-character class glob that
    matches exactly it.
    """
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name, LINE_SCHEMA)


# ---------------------------------------------------------------- training lines

def training_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Training lines parsed into 43 typed columns and the binary label."""
    return training.parse_training_lines(_lines(spark, folder, TRAIN_LINES))


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training feature vectors with labels, rows with a missing feature skipped."""
    return training.training_features(training_csv_scan(spark, folder))


def training_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed, usable, normal and attack training rows: the check before fitting."""
    return training.class_counts(training_csv_scan(spark, folder))


# ---------------------------------------------------------------- capture lines

def capture_records(spark: SparkSession, folder: str) -> DataFrame:
    """Capture lines as the 42-field records a replay sends."""
    return capture.capture_records(_lines(spark, folder, REPLAY_LINES))


def capture_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Capture lines kept and dropped, and kept records whose features will not decode."""
    return capture.line_quality(_lines(spark, folder, REPLAY_LINES))


def replay_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable capture line as one keyless JSON message for the traffic topic."""
    return capture.to_messages(capture_records(spark, folder))


# ---------------------------------------------------------------- topic messages

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPIC_MESSAGES, TOPIC_SCHEMA)


def _message_stream(spark: SparkSession, folder: str) -> DataFrame:
    return archive_stream(spark, stream_path(spark, table_path(folder, TOPIC_MESSAGES)), starting="earliest")


def topic_subscribe(spark: SparkSession, folder: str) -> DataFrame:
    """The traffic topic read as a stream from the earliest offset, each message once."""
    root = Layout(new_root(spark, "subscribe"))
    stream = decode.subscribe(_message_stream(spark, folder)).select(
        "partition", "offset", "value", "timestamp")
    drain(start_table_sink(stream, root.messages, root.checkpoint("messages"), DRAIN, None))
    return spark.read.schema(stream.schema).parquet(root.messages)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic payloads decoded into the five typed fields, incomplete ones dropped."""
    return decode.decoded_traffic(_messages(spark, folder))


def decode_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Messages read, traffic messages, decoded rows and dropped rows."""
    return decode.decode_outcomes(_messages(spark, folder))


# ---------------------------------------------------------------- model

_cache_lock = threading.Lock()
_models: dict = {}
_runs: dict = {}


def _session_key(spark: SparkSession, folder: str, seed: int) -> tuple:
    return (spark.sparkContext.applicationId, folder.rstrip("/"), seed)


def trained_model(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED):
    """The location and the training summary of the session's latest model for a training table.

    Trains one if there is none yet, or if the table's files have changed since.
    """
    key, files_now = _session_key(spark, folder, seed), fingerprint(spark, table_path(folder, TRAIN_LINES))
    with _cache_lock:
        if key not in _models or _models[key][0] != files_now:
            _models[key] = (files_now, *_trained(spark, folder, seed))
        return _models[key][1:]


def _trained(spark: SparkSession, folder: str, seed: int) -> tuple[str, dict]:
    """Train and save a new model; its location and summary."""
    layout = Layout(new_root(spark, "model"))
    return layout.model, train_detector(
        _lines(spark, folder, TRAIN_LINES), layout.model, ForestParams(seed=seed)).summary


def train_detector_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit the 10-tree forest on all usable training rows, save it, and summarise it.

    From then on the session's other jobs on this folder score with the new model.
    """
    files_now = fingerprint(spark, table_path(folder, TRAIN_LINES))
    path, summary = _trained(spark, folder, seed)
    with _cache_lock:
        _models[_session_key(spark, folder, seed)] = (files_now, path, summary)
    return _summary_frame(spark, summary)


def _summary_frame(spark: SparkSession, summary: dict) -> DataFrame:
    schema = ("num_trees int, training_rows bigint, attack_rows bigint, max_depth int, "
              "training_accuracy double")
    row = (summary["num_trees"], summary["training_rows"], summary["attack_rows"],
           summary["max_depth"], summary["training_accuracy"])
    return spark.createDataFrame([row], schema)


def _model(spark: SparkSession, folder: str) -> PipelineModel:
    path, _ = trained_model(spark, folder)
    return load_model(path)


def score_capture_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture record that survives the wire, scored in batch with the saved model."""
    records = capture.wire_safe(capture_records(spark, folder))
    typed = records.select("line_id", "label", *[F.col(c).cast("int").alias(c)
                                                 for c in ("duration", "src_bytes", "dst_bytes")])
    return score(_model(spark, folder), typed).select(
        "line_id", "label", "features", "probability", "prediction")


def typed_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The capture records that survive the wire, with typed measurements, label and label name."""
    records = capture.capture_records(_lines(spark, folder, REPLAY_LINES), with_name=True)
    typed = [f"int(`{c}`) AS `{c}`" if c in FEATURES else f"{training.typed_token_sql(c, f'`{c}`')} AS `{c}`"
             for c in MEASUREMENTS]
    return capture.wire_safe(records).selectExpr("line_id", "label", "label_name", *typed)


def detection_by_attack(spark: SparkSession, folder: str) -> DataFrame:
    """For each label name of the captures, how many records the detector catches, and whether training saw it."""
    scored = score(_model(spark, folder), typed_captures(spark, folder))
    trained = training_csv_scan(spark, folder).dropna(subset=FEATURES)
    return reports.detection_by_name(scored, trained)


def full_record_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all 41 measurements, save that model beside the current one, and compare both on the captures."""
    path, summary = trained_model(spark, folder)
    parsed = training_csv_scan(spark, folder).dropna(subset=FEATURES)
    rows = in_fixed_parts(parsed.select("line_id", *MEASUREMENTS, "label"), fit_parts(summary["training_rows"]))
    full_path = f"{path}-all-measurements"
    save_model(build_full_pipeline().fit(rows), full_path)
    captures = typed_captures(spark, folder)
    compared = [
        reports.detection_counts(score(load_model(saved), captures)).select(
            F.lit(name).alias("model"), F.lit(summary["training_rows"]).cast("bigint").alias("training_rows"), "*")
        for name, saved in (("three_features", path), ("all_measurements", full_path))
    ]
    return compared[0].unionByName(compared[1])


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the training lines, score the capture lines, count matching verdicts."""
    return reports.accuracy_counts(score_capture_batch(spark, folder))


# ---------------------------------------------------------------- streaming service

def service_layout(spark: SparkSession, folder: str) -> Layout:
    """Bring the session's service run over the topic up to date and return its layout.

    Every call resumes the run's checkpoints, so only messages that arrived
    since the last call are processed. The prediction, quarantine, alert and accuracy tables it leaves behind are
    what the stream reports read.
    """
    key = _session_key(spark, folder, DEFAULT_SEED)
    model = _model(spark, folder)
    with _cache_lock:
        if key not in _runs:
            _runs[key] = Layout(new_root(spark, "service"))
        drain_service(spark, _message_stream(spark, folder), model, _runs[key], dedupe=True)
        return _runs[key]


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_predictions(spark, service_layout(spark, folder))


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction table: every decodable topic message, stamped and scored once."""
    return _predictions(spark, folder)


def quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table: every predicted attack of the prediction table, once."""
    return read_quarantine(spark, service_layout(spark, folder))


def alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """All alert rows emitted over the micro-batches of the alert stream."""
    return read_sink_table(spark, service_layout(spark, folder).alerts, PREDICTION_SCHEMA)


def _one_row_or(default: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.unionByName(default.where(F.lit(rows.isEmpty())))


def accuracy_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The last value of the running accuracy (null when nothing was scored)."""
    latest = read_latest(spark, service_layout(spark, folder).accuracy, ACCURACY_SCHEMA)
    empty = spark.createDataFrame([(None,)], ACCURACY_SCHEMA)
    return _one_row_or(empty, latest)


def stored_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of all stored predictions, recomputed in batch."""
    return reports.accuracy(_predictions(spark, folder))


def incident_log(spark: SparkSession, folder: str) -> DataFrame:
    """The latest 10 predicted attacks of the prediction table, newest last."""
    return reports.incidents(_predictions(spark, folder))


def quarantine_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Whether quarantine holds exactly the predicted attacks, as counts of unmatched rows."""
    layout = service_layout(spark, folder)
    return reports.reconcile(read_predictions(spark, layout), read_quarantine(spark, layout))


def prediction_dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction-table rows before and after removing rows equal in every column."""
    return reports.dedup_counts(_predictions(spark, folder))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic scanned, blocked threats and status, as the dashboard stream keeps them."""
    layout = service_layout(spark, folder)
    view = Layout(new_root(spark, "dashboard"))
    board = start_dashboard(spark, layout, out=view)  # refreshes every 3 seconds
    try:
        board.processAllAvailable()
    finally:
        board.stop()
    empty = spark.createDataFrame([(0, 0, "no_data")], DASHBOARD_SCHEMA)
    return _one_row_or(empty, read_latest(spark, view.dashboard, DASHBOARD_SCHEMA))


def hourly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic, attacks and right verdicts by UTC hour of message time, kept as a stream over the topic."""
    layout = Layout(new_root(spark, "hourly"))
    decoded = decode.decoded_traffic(
        _message_stream(spark, folder), keep=["partition", "offset", "timestamp"])
    hours = reports.hourly_counts(score(_model(spark, folder), decoded))
    drain(start_result_log(hours, layout.dashboard, layout.checkpoint("hourly"), DRAIN))
    return read_latest(spark, layout.dashboard, HOURLY_SCHEMA)


def attack_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted attacks grouped into incidents: one row for each wave against a service.

    A stream collects the attacks with their own timestamps; the waves are formed over
    all of them, so a late message still counts and may join two waves into one.
    """
    layout = Layout(new_root(spark, "incidents"))
    decoded = decode.decoded_traffic(
        _message_stream(spark, folder), keep=["partition", "offset", "timestamp"], schema=SERVICE_SCHEMA)
    found = reports.attacks(score(_model(spark, folder), decoded)).select(*ATTACK_SCHEMA.fieldNames())
    drain(start_table_sink(found, layout.alerts, layout.checkpoint("alerts"), DRAIN))
    return reports.attack_waves(read_sink_table(spark, layout.alerts, ATTACK_SCHEMA))


def archive_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable traffic message with all its measurements, archived by date; the others are set aside."""
    layout = Layout(new_root(spark, "archive"))
    drain(start_archive(_message_stream(spark, folder), layout, DRAIN))
    return read_archive(spark, layout)


def traffic_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each measurement of live traffic has moved away from the training data, by UTC date."""
    root = new_root(spark, "drift")
    usable = decode.traffic_records(_messages(spark, folder)).where("usable")
    live = usable.withColumn("date", utc_date(F.col("timestamp")))
    trained = training_csv_scan(spark, folder).dropna(subset=FEATURES)
    drift.value_counts(live, "date").write.parquet(f"{root}/live")
    drift.value_counts(trained).write.parquet(f"{root}/training")
    return drift.drift(spark.read.parquet(f"{root}/training"), spark.read.parquet(f"{root}/live"))


def retrain_from_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain with labelled live traffic added, and use the new model only if it judges the latest day better."""
    layout, lines = Layout(new_root(spark, "retraining")), _lines(spark, folder, TRAIN_LINES)
    use_model(spark, layout, layout.model, train_detector(lines, layout.model).summary["training_rows"])
    return retrain(spark, lines, _messages(spark, folder), layout)


def rescore_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score the topic, retrain from its labelled traffic, and bring predictions and quarantine up to date."""
    layout, messages = Layout(new_root(spark, "rescoring")), _messages(spark, folder)
    drain(start_scoring(_message_stream(spark, folder), _model(spark, folder), layout, DRAIN))
    path, _ = teach(_lines(spark, folder, TRAIN_LINES), stored_labelled_traffic(messages), layout)
    return rescore(spark, layout, load_model(path))


def split_deliveries(feed: DataFrame, folder: str) -> list[int]:
    """Write a topic feed into one folder for each ``delivery``; their numbers, in the order in which they arrive."""
    # Put in order first, so that a delivery takes few files however its rows were spread.
    feed.repartitionByRange("delivery", "partition", "offset").write.partitionBy("delivery").parquet(folder)
    return [r.delivery for r in feed.select("delivery").distinct().orderBy("delivery").collect()]


def deliver(spark: SparkSession, folder: str, deliveries: list[int], archive: str) -> None:
    """Let deliveries of a split feed reach the topic's archive, all at once."""
    arrived = spark.read.schema(TOPIC_SCHEMA).parquet(*(f"{folder}/delivery={x}" for x in deliveries))
    arrived.write.mode("append").parquet(archive)


def report_by_delivery(spark: SparkSession, feed: DataFrame, model: PipelineModel,
                       layout: Layout) -> DataFrame:
    """The live report as it stood after each ``delivery`` of a topic feed.

    Deliveries reach the topic's archive one by one, in ascending order, while scoring
    and the dashboard run as they do in the service. Each delivery is shown once both
    have taken it up. One row per delivery; one without usable messages repeats the counts.
    """
    split, archive = f"{layout.root}/deliveries", layout.messages
    deliveries = split_deliveries(feed, split)
    make_folder(spark, archive)
    queries = [start_scoring(archive_stream(spark, archive), model, layout)]
    shown = []
    try:
        for delivery in deliveries:
            deliver(spark, split, [delivery], archive)
            queries[0].processAllAvailable()
            if len(queries) == 1:  # the dashboard can follow the prediction table once it exists
                queries.append(start_dashboard(spark, layout, refresh=None))
            queries[1].processAllAvailable()
            latest = read_latest(spark, layout.dashboard, DASHBOARD_SCHEMA).first()
            shown.append((delivery, *(latest or (0, 0, reports.STATUS_NO_DATA))))
    finally:
        for query in queries:
            query.stop()
    return spark.createDataFrame(
        shown, "delivery bigint, traffic_scanned bigint, blocked_threats bigint, status string")


def live_report_status(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's counters and status after each delivery of the topic feed."""
    feed = spark.read.parquet(table_path(folder, TOPIC_FEED))
    return report_by_delivery(spark, feed, _model(spark, folder), Layout(new_root(spark, "live")))


def restart_scoring(spark: SparkSession, messages: DataFrame, model: PipelineModel,
                    layout: Layout) -> DataFrame:
    """Score and quarantine ``messages``, stopping both part-way and resuming them.

    The first run stops once each query has committed a micro-batch (the
    scorer possibly mid-batch); the second restarts both on the same
    checkpoints and output folders and drains the rest. One row: rows in the
    prediction table, rows in the quarantine table, and predicted attacks.
    """
    scoring = start_scoring(messages, model, layout)
    wait_for(spark, f"{layout.predictions}/_spark_metadata", scoring)
    quarantine = start_quarantine(spark, layout)
    stop_after_commits(scoring, 1)
    # The scorer has committed by now, so the quarantine has rows to commit too.
    stop_after_commits(quarantine, 1)
    drain(start_scoring(messages, model, layout, DRAIN))
    drain(start_quarantine(spark, layout, DRAIN))
    predictions = read_predictions(spark, layout)
    quarantined = read_quarantine(spark, layout)
    return predictions.agg(
        F.count(F.lit(1)).alias("prediction_rows"),
        F.count_if(F.col("prediction") == F.lit(1.0)).alias("prediction_attack_rows"),
    ).select(
        "prediction_rows",
        quarantined.agg(F.count(F.lit(1))).scalar().alias("quarantine_rows"),
        "prediction_attack_rows",
    )


def replay_with_restart(spark: SparkSession, lines: DataFrame, layout: Layout) -> DataFrame:
    """Replay capture lines, stopping after the first committed batch and resuming.

    Returns the message table the replay wrote, read through its commit log.
    """
    checkpoint = layout.checkpoint("replay")
    first = start_replay(lines, checkpoint, sink_path=layout.messages)
    stop_after_commits(first, 1)
    drain(start_replay(lines, checkpoint, sink_path=layout.messages, trigger=DRAIN))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(layout.messages)


def detection_service(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model, run scoring, quarantine, alerts and accuracy together until the topic is consumed; report totals."""
    layout = Layout(new_root(spark, "detection"))
    train_detector(_lines(spark, folder, TRAIN_LINES), layout.model, ForestParams())
    run_until_consumed(
        spark, _message_stream(spark, folder), load_model(layout.model), layout, dedupe=True)
    return service_totals(spark, layout)


# ---------------------------------------------------------------- storage reports

def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORE_OBJECTS, LISTING_SCHEMA)


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Stored objects under predictions/, once each, with size and modification time."""
    return files.inventory(_listing(spark, folder))


def parquet_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet data files of the predictions/ listing, by exact suffix."""
    return files.data_files(file_inventory(spark, folder))


def snapshot_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The first 30 Parquet data files under predictions/ in name order."""
    return files.first_files(parquet_data_files(spark, folder))


def storage_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Files and Parquet files under predictions/, with the first five Parquet names."""
    return files.storage_summary(file_inventory(spark, folder))


def snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first 30 Parquet files of the prediction folder and count rows read."""
    return files.snapshot_load(spark, service_layout(spark, folder).predictions)
