"""Archived traffic, incidents, drift and retraining, against plain Python over the same messages."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from connwatch.operators import decode, drift, reports
from connwatch.operators.model import load_model, score
from connwatch.plans import jobs
from connwatch.schemas import (
    FEATURES,
    MEASUREMENTS,
    RATE_MEASUREMENTS,
    RECORD_SCHEMA,
    TEXT_MEASUREMENTS,
    TOPIC_SCHEMA,
)
from connwatch.sources.tables import read_table
from connwatch.sources.topic import archive_stream
from connwatch.streaming.archive import read_archive, read_rejects, start_archive
from connwatch.streaming.restart import drain
from connwatch.streaming.retraining import model_in_use, retrain, use_model
from connwatch.streaming.service import DRAIN, train_detector
from connwatch.workspace import Layout
from tests.conftest import bag

T0 = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
USABLE = {"duration": 0, "src_bytes": 1, "dst_bytes": 2}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def topic(spark, payloads, start=0):
    """Messages made up for the tests, a minute apart."""
    return spark.createDataFrame(
        [("network_traffic", 0, start + i, None, p if p is None or isinstance(p, bytes) else json.dumps(p).encode(),
          T0 + dt.timedelta(minutes=i), 0) for i, p in enumerate(payloads)], TOPIC_SCHEMA)


def measured(name, value):
    """A measurement as the archive should hold it, from its parsed JSON value."""
    whole = isinstance(value, int) and not isinstance(value, bool)
    if name in FEATURES or name == "label":
        return value if whole and -2**31 <= value < 2**31 else None
    if isinstance(value, bool) or not isinstance(value, (str, int, float)):
        return None
    if name in TEXT_MEASUREMENTS:
        return str(value)
    text = str(value).strip(" \t\r\n")
    if name in RATE_MEASUREMENTS:
        return float(text) if re.fullmatch(r"[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?", text) else None
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and -2**31 <= int(text) < 2**31 else None


def plain_archive(spark, folder):
    """Archived and rejected messages of a folder, by plain Python."""
    archived, rejected = [], []
    rows = read_table(spark, folder, jobs.TOPIC_MESSAGES, TOPIC_SCHEMA).where("topic = 'network_traffic'")
    for r in {(r.partition, r.offset): r for r in rows.collect()}.values():
        try:
            body = json.loads(bytes(r.value).decode("utf-8"))
        except (TypeError, ValueError):
            body = None
        fields = {c: measured(c, body.get(c)) for c in [*MEASUREMENTS, "label"]} if isinstance(body, dict) else {}
        if any(fields.get(c) is None for c in FEATURES):
            rejected.append((r.partition, r.offset, r.timestamp, r.value))
        else:
            archived.append((r.partition, r.offset, r.timestamp, *fields.values()))
    return archived, rejected


def test_archive_holds_every_message_once(spark, small, scratch):
    layout = Layout(scratch)
    source = archive_stream(spark, jobs.stream_path(spark, jobs.table_path(small, jobs.TOPIC_MESSAGES)), starting="earliest")
    drain(start_archive(source, layout, DRAIN))
    archived, rejected = plain_archive(spark, small)
    assert bag(read_archive(spark, layout).collect()) == bag(archived)
    assert bag(read_rejects(spark, layout).collect()) == bag(rejected)
    assert read_archive(spark, layout).schema == RECORD_SCHEMA


def test_archive_goes_on_after_a_stop(spark, scratch):
    layout = Layout(scratch)
    first = topic(spark, [USABLE, None, b"", b"[1]", USABLE | {"count": "7 ", "serror_rate": 0.5, "hot": "1.0"}])
    for part in (first, first.where("offset > 2").unionByName(topic(spark, [USABLE | {"flag": 3}], start=5))):
        part.write.mode("append").parquet(f"{scratch}/topic")
        drain(start_archive(archive_stream(spark, f"{scratch}/topic", starting="earliest"), layout, DRAIN))
    got = {r.offset: r for r in read_archive(spark, layout).collect()}
    assert sorted(got) == [0, 4, 5]
    assert (got[4]["count"], got[4].serror_rate, got[4].hot, got[5].flag) == (7, 0.5, None, "3")
    assert sorted((r.offset, r.value) for r in read_rejects(spark, layout).collect()) == [
        (1, None), (2, b""), (3, b"[1]")]
    assert read_archive(spark, layout, "2026-03-03").count() == 0
    assert read_archive(spark, layout, "2026-03-02", "2026-03-02").count() == 3


def waves(found, gap):
    """Incidents of ``(protocol, service, time, src, dst)`` rows, one attack after the other."""
    out, last = [], {}
    for name, service, at, src, dst in sorted(found, key=lambda r: r[2]):
        wave = last.get((name, service))
        if wave is None or at - wave[3] >= gap:
            wave = last[name, service] = [name, service, at, at, 0, 0, 0]
            out.append(wave)
        wave[3:] = [at, wave[4] + 1, wave[5] + src, wave[6] + dst]
    return out


def test_incidents_equal_a_plain_walk(spark, small):
    messages = read_table(spark, small, jobs.TOPIC_MESSAGES, TOPIC_SCHEMA)
    decoded = decode.decoded_traffic(messages, keep=["partition", "offset", "timestamp"], schema=jobs.SERVICE_SCHEMA)
    scored = score(load_model(jobs.trained_model(spark, small)[0]), decoded)
    found = [(r.protocol_type, r.service, r.timestamp, r.src_bytes, r.dst_bytes)
             for r in reports.attacks(scored).collect()]
    got = jobs.attack_incidents(spark, small)
    assert got.columns == ["protocol_type", "service", "started", "ended", "attacks", "src_bytes", "dst_bytes"]
    assert bag(got.collect()) == bag(waves(found, dt.timedelta(minutes=10)))


def test_a_pause_of_exactly_the_gap_ends_an_incident(spark):
    second, tick = dt.timedelta(seconds=1), dt.timedelta(microseconds=1)
    old = dt.datetime(1969, 12, 31, 23, 59, 55, tzinfo=dt.timezone.utc)
    times = [start + x for start in (T0, old) for x in (0 * second, 10 * second - tick, 20 * second - tick, 21 * second)]
    found = [(name, service, at, 1, 2) for at in times for name, service in (("tcp", None), ("TCP", "a"), (None, "a"))]
    rows = spark.createDataFrame(
        found, "protocol_type string, service string, timestamp timestamp, src_bytes int, dst_bytes int")
    want = [[*w[:2], *(t.astimezone(dt.timezone.utc) for t in w[2:4]), *w[4:]] for w in waves(found, 10 * second)]
    got = reports.attack_waves(rows, 10).selectExpr(
        "protocol_type", "service", "unix_micros(started)", "unix_micros(ended)", "attacks", "src_bytes", "dst_bytes")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    assert bag(got.collect()) == bag([[*w[:2], *((t - epoch) // tick for t in w[2:4]), *w[4:]] for w in want])
    assert reports.attack_waves(rows.limit(0), 10).count() == 0


def distance(name, training, live):
    """The distance of two lists of values, straight from its definition."""
    if not training or not live:
        return None
    a, b = Counter(training), Counter(live)
    if name in TEXT_MEASUREMENTS:
        return sum(abs(a[x] / len(training) - b[x] / len(live)) for x in {*a, *b}) / 2
    most = to_a = to_b = 0
    for x in sorted({*a, *b}):
        to_a, to_b = to_a + a[x], to_b + b[x]
        most = max(most, abs(to_a / len(training) - to_b / len(live)))
    return most


def plain_drift(training, live):
    days, out = defaultdict(list), []
    for r in live:
        days[r.date].append(r)
    for day, rows in days.items():
        for c in MEASUREMENTS:
            a, b = ([r[c] for r in side if r[c] is not None and r[c] != ""] for side in (training, rows))
            out.append((day, c, len(a), len(training) - len(a), len(b), len(rows) - len(b), distance(c, a, b)))
    return out


def test_drift_equals_its_definition(spark, small):
    training = jobs.training_csv_scan(spark, small).dropna(subset=FEATURES).collect()
    messages = read_table(spark, small, jobs.TOPIC_MESSAGES, TOPIC_SCHEMA)
    live = decode.traffic_records(messages).where("usable").withColumn("date", F.to_date("timestamp")).collect()
    assert bag(jobs.traffic_drift(spark, small).collect()) == bag(plain_drift(training, live))


def test_drift_of_few_and_missing_values(spark):
    def records(*rows):
        """Records of (date, duration, flag, serror_rate), all else missing."""
        frame = spark.createDataFrame(list(rows), "date date, duration int, flag string, serror_rate double")
        return frame.withColumns({c: F.lit(None) for c in MEASUREMENTS if c not in frame.columns})

    day, later = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    training = records((None, -5, "SF", 0.5), (None, 70000, "", -0.0), (None, 70000, "sf", 1e300), (None, 3, None, None))
    live = records((day, -70000, "SF", 0.0), (day, 70000, "SF ", 2.0), (later, 2**31 - 1, None, None))
    for known in (training, training.limit(0)):
        got = drift.drift(drift.value_counts(known), drift.value_counts(live, "date"))
        assert bag(got.collect()) == bag(plain_drift(known.collect(), live.collect()))
    assert drift.drift(drift.value_counts(training), drift.value_counts(live.limit(0), "date")).count() == 0


def test_retraining_compares_both_models_on_the_latest_day(spark, small):
    current, new = jobs.retrain_from_traffic(spark, small).collect()
    messages = read_table(spark, small, jobs.TOPIC_MESSAGES, TOPIC_SCHEMA)
    decoded = decode.decoded_traffic(messages, keep=["partition", "offset", "timestamp"]).where("label IN (0, 1)")
    days = Counter(r.timestamp.date() for r in decoded.select(F.col("timestamp")).collect())
    assert (current.model, new.model) == ("current", "retrained")
    assert current.training_rows == jobs.training_features(spark, small).count()
    assert new.training_rows == current.training_rows + sum(days.values()) - days[max(days)]
    assert current.scored_rows == new.scored_rows == days[max(days)] and current.attack_rows == new.attack_rows
    right = [r.detected_attacks + r.scored_rows - r.attack_rows - r.false_alarms for r in (current, new)]
    assert new.in_use == (right[1] > right[0]) != current.in_use
    judged = score(load_model(jobs.trained_model(spark, small)[0]), decoded.where(F.to_date("timestamp") == max(days)))
    assert tuple(reports.detection_counts(judged).first()) == tuple(current)[2:6]


def test_a_better_model_comes_into_use_and_stays_beside_the_old_one(spark, scratch):
    """Made-up traffic that contradicts the training lines, so that only a retrained model is right."""
    layout = Layout(scratch)

    def line(size, name):
        return (size, "t.csv", size, ",".join(["0", "tcp", "http", "SF", str(size), *["0"] * 36, name, "20"]))

    lines = spark.createDataFrame([line(i, "normal" if i < 50 else "neptune") for i in range(100)], jobs.LINE_SCHEMA)
    use_model(spark, layout, layout.model, train_detector(lines, layout.model).summary["training_rows"])
    nothing = retrain(spark, lines, topic(spark, [USABLE]), layout).collect()
    assert [(r.training_rows, r.scored_rows, r.in_use) for r in nothing] == [(100, 0, True), (100, 0, False)]
    assert model_in_use(spark, layout).model == layout.model

    turned = [USABLE | {"src_bytes": i % 100, "label": int(i % 100 < 50)} for i in range(1500)]
    current, new = retrain(spark, lines, topic(spark, turned), layout).collect()
    assert new.in_use and not current.in_use and new.training_rows == 100 + 720
    used = model_in_use(spark, layout)
    assert used.model != layout.model and used.training_rows == 820
    assert load_model(layout.model) and load_model(used.model)
