"""Reports that compare the detector's verdicts by attack, by hour, by model and by delivery."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from connwatch.operators import decode, reports
from connwatch.operators.model import load_model, score
from connwatch.plans import jobs
from connwatch.schemas import TOPIC_SCHEMA
from connwatch.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def test_detection_by_attack_equals_plain_counts(spark, small):
    lines = {r.line_id: r.line for r in read_table(spark, small, jobs.REPLAY_LINES, jobs.LINE_SCHEMA).collect()}
    names, detected = Counter(), Counter()
    for r in jobs.score_capture_batch(spark, small).collect():
        name = lines[r.line_id].strip(" \t\r\n").split(",")[41]
        names[name] += 1
        detected[name] += r.prediction == 1.0
    trained = {r.label_name for r in jobs.training_csv_scan(spark, small)
               .dropna(subset=["duration", "src_bytes", "dst_bytes"]).collect()} - {None}
    got = {r.label_name: (r.records, r.detected, r.in_training)
           for r in jobs.detection_by_attack(spark, small).collect()}
    assert got == {name: (n, detected[name], name in trained) for name, n in names.items()}


def test_both_models_score_every_capture(spark, small):
    rows = {r.model: r for r in jobs.full_record_detector(spark, small).collect()}
    old, new = rows["three_features"], rows["all_measurements"]
    assert old[1:4] == new[1:4]
    accuracy = jobs.holdout_accuracy(spark, small).first()
    assert old.scored_rows == accuracy.scored_rows
    assert old.detected_attacks + old.scored_rows - old.attack_rows - old.false_alarms == accuracy.correct_rows
    assert old.training_rows == jobs.training_features(spark, small).count()


def test_hours_equal_a_plain_count_in_any_time_zone(spark, small):
    messages = read_table(spark, small, jobs.TOPIC_MESSAGES, TOPIC_SCHEMA)
    decoded = decode.decoded_traffic(messages, keep=["partition", "offset", "timestamp"])
    model = load_model(jobs.trained_model(spark, small)[0])
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in score(model, decoded).select("*", F.unix_seconds("timestamp").alias("at")).collect():
        counts = want[r["at"] // 3600 * 3600]
        for i, x in enumerate([True, r.label == 1, r.prediction == 1.0, r.label == r.prediction]):
            counts[i] += x
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = jobs.hourly_detection(spark, small).select(F.unix_seconds("hour").alias("at"), "*").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r["at"]: list(r[2:]) for r in hours} == dict(want)


def test_report_follows_every_delivery(spark, small):
    feed = spark.read.parquet(os.path.join(small, "topic_feed.parquet"))
    model = load_model(jobs.trained_model(spark, small)[0])
    shown = jobs.live_report_status(spark, small).collect()
    assert [r.delivery for r in shown] == sorted({r.delivery for r in feed.select("delivery").collect()})
    for r in shown:
        arrived = feed.where(F.col("delivery") <= r.delivery).select(*TOPIC_SCHEMA.fieldNames())
        assert tuple(r[1:]) == tuple(reports.dashboard(score(model, decode.decoded_traffic(arrived))).first())
