"""Streaming jobs over small archived topics: stream equals batch, restarts are exact."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from connwatch.operators import decode, reports
from connwatch.operators.model import ForestParams, fit_detector
from connwatch.plans.jobs import replay_with_restart, restart_scoring, split_deliveries
from connwatch.schemas import LINE_SCHEMA, PREDICTION_COLUMNS, PREDICTION_SCHEMA, TOPIC_SCHEMA
from connwatch.sources.topic import archive_stream
from connwatch.streaming.replay import capture_stream, replay_messages
from connwatch.streaming.restart import drain
from connwatch.streaming.scoring import ACCURACY_SCHEMA, DASHBOARD_SCHEMA, scored_stream, start_dashboard
from connwatch.streaming.service import drain_service, service_totals
from connwatch.streaming.sinks import read_latest, start_table_sink
from connwatch.workspace import Layout

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
NO_TIME = [c for c in PREDICTION_COLUMNS if c != "timestamp"]


def invented_messages(n=400, seed=11):
    """Invented traffic messages over 3 partitions, with retries, copies and bad payloads."""
    rnd = random.Random(seed)
    rows, offsets = [], {0: 0, 1: 0, 2: 0}
    for i in range(n):
        p = rnd.choice([0, 0, 1, 2])
        attack = rnd.random() < 0.4
        body = {"duration": rnd.randint(0, 9), "protocol_type": rnd.choice(["tcp", "udp"]),
                "src_bytes": rnd.randint(0, 200) if attack else rnd.randint(150, 9000),
                "dst_bytes": rnd.randint(0, 900), "label": int(attack)}
        if i % 37 == 0:
            body = {"status": "init"}
        if i % 41 == 0:
            body["label"] = None
        value = json.dumps(body).encode()
        row = ("network_traffic", p, offsets[p], None, value, T0 + dt.timedelta(seconds=i), 0)
        offsets[p] += 1
        rows.append(row)
        if i % 29 == 0:
            rows.append(row)  # delivered twice
        if i % 31 == 0:
            rows.append(("network_traffic", p, offsets[p], None, value,
                         T0 + dt.timedelta(seconds=i, milliseconds=3), 0))  # producer retry
            offsets[p] += 1
    rows.append(("sensor_heartbeat", 0, 0, b"s-1", b'{"sensor":"s-1","lag_ms":3}', T0, 1))
    return rows


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic"))
    rows = invented_messages()
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    df.repartitionByRange(6, "timestamp", "partition", "offset").write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def model(spark, archive):
    batch = decode.decode_messages(decode.subscribe(spark.read.schema(TOPIC_SCHEMA).parquet(archive)))
    return fit_detector(batch.fillna({"label": 1}), ForestParams(num_trees=10, seed=5))


def batch_scored(spark, archive, model):
    return scored_stream(spark.read.schema(TOPIC_SCHEMA).parquet(archive), model)


def rows_without_time(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                  for r in df.select(*NO_TIME).collect())


def test_service_outputs_equal_batch(spark, archive, model, scratch):
    layout = Layout(os.path.join(scratch, "svc"))
    drain_service(spark, archive_stream(spark, archive, max_files_per_trigger=2), model, layout)
    stored = spark.read.schema(PREDICTION_SCHEMA).parquet(layout.predictions)
    expected = batch_scored(spark, archive, model)
    assert rows_without_time(stored) == rows_without_time(expected)
    quarantine = spark.read.schema(PREDICTION_SCHEMA).parquet(layout.quarantine)
    alerts = spark.read.schema(PREDICTION_SCHEMA).parquet(layout.alerts)
    assert rows_without_time(quarantine) == rows_without_time(reports.attacks(stored))
    assert sorted(map(tuple, alerts.collect())) == sorted(map(tuple, quarantine.collect()))
    live = read_latest(spark, layout.accuracy, ACCURACY_SCHEMA).first().live_accuracy
    assert live == pytest.approx(reports.accuracy(stored).first().live_accuracy, abs=1e-12)
    totals = service_totals(spark, layout).first()
    assert totals.scanned == stored.count() and totals.quarantined == quarantine.count()
    recon = reports.reconcile(stored, quarantine).first()
    assert recon.missing_rows == 0 and recon.extra_rows == 0
    # Every row of one micro-batch shares its processing time.
    assert stored.select("timestamp").distinct().count() >= 2


def test_restart_neither_repeats_nor_skips(spark, archive, model, scratch):
    layout = Layout(os.path.join(scratch, "restart"))
    msgs = archive_stream(spark, archive, max_files_per_trigger=1)
    out = restart_scoring(spark, msgs, model, layout).first()
    decoded = decode.decode_messages(decode.subscribe(spark.read.schema(TOPIC_SCHEMA).parquet(archive)))
    assert out.prediction_rows == decoded.count()
    assert out.quarantine_rows == out.prediction_attack_rows
    stored = spark.read.schema(PREDICTION_SCHEMA).parquet(layout.predictions)
    assert rows_without_time(stored) == rows_without_time(batch_scored(spark, archive, model))


def test_dashboard_stream_and_empty_table(spark, archive, model, scratch):
    layout = Layout(os.path.join(scratch, "dash"))
    empty = spark.createDataFrame([], PREDICTION_SCHEMA)
    assert reports.dashboard(empty).first().asDict() == {
        "traffic_scanned": 0, "blocked_threats": 0, "status": "no_data"}
    assert reports.accuracy(empty).first().live_accuracy is None
    drain_service(spark, archive_stream(spark, archive), model, layout)
    q = start_dashboard(spark, layout, trigger={"availableNow": True})
    q.awaitTermination()
    board = read_latest(spark, layout.dashboard, DASHBOARD_SCHEMA).first()
    stored = spark.read.schema(PREDICTION_SCHEMA).parquet(layout.predictions)
    assert board.traffic_scanned == stored.count()
    assert board.blocked_threats == stored.where(F.col("prediction") == 1.0).count()
    assert board.status == ("attack_detected" if board.blocked_threats else "secure")


def test_latest_start_skips_the_backlog(spark, archive):
    stream = archive_stream(spark, archive, starting="latest")
    batch = spark.read.schema(TOPIC_SCHEMA).parquet(archive)
    # Applying the same start filter to the archive keeps nothing already archived.
    from connwatch.sources.topic import _at_or_after, _start_offsets
    cond = _at_or_after(_start_offsets(batch, "network_traffic", "latest"))
    assert batch.where(F.col("topic") == "network_traffic").where(cond).count() == 0
    assert stream.isStreaming


def test_replay_stream_with_restart(spark, scratch):
    folder = os.path.join(scratch, "incoming")
    base = "0,tcp,http,SF,181,5450," + ",".join(["0"] * 35)
    lines = []
    for f in range(4):
        for n in range(5):
            lid = f * 100 + n
            label = "normal" if n % 2 else "smurf"
            text = f"{base},{label},21" if n != 3 else "too,short"
            lines.append((lid, f"capture/{f}.txt", n + 1, text))
    df = spark.createDataFrame(lines, LINE_SCHEMA)
    for f in range(4):
        df.where(F.col("file_name") == f"capture/{f}.txt").coalesce(1).write.mode("append").parquet(folder)
    stream = capture_stream(spark, folder, fmt="parquet", max_files_per_trigger=1)
    out = replay_with_restart(spark, stream, Layout(os.path.join(scratch, "replay")))
    got = sorted((r.line_id, json.dumps(json.loads(r.value), sort_keys=True)) for r in out.collect())
    want = sorted((r.line_id, json.dumps(json.loads(r.value), sort_keys=True))
                  for r in replay_messages(df).collect())
    assert got == want and len(got) == 16
    assert all(r.key is None and r.topic == "network_traffic" for r in out.collect())


def test_readers_skip_uncommitted_files_and_reruns_add_nothing(spark, archive, model, scratch):
    from connwatch.operators.files import snapshot_load
    from connwatch.streaming.sinks import read_table

    layout = Layout(os.path.join(scratch, "stray"))
    drain_service(spark, archive_stream(spark, archive), model, layout)
    committed = read_table(spark, layout.predictions, PREDICTION_SCHEMA).count()
    raw_before = snapshot_load(spark, layout.predictions).first()
    # A leftover file of a batch that never committed (made up for the test).
    read_table(spark, layout.predictions, PREDICTION_SCHEMA).limit(5).coalesce(1).write.parquet(
        os.path.join(scratch, "leftover"))
    leftover = [f for f in os.listdir(os.path.join(scratch, "leftover")) if f.endswith(".parquet")][0]
    os.link(os.path.join(scratch, "leftover", leftover),
            os.path.join(layout.predictions, "part-99999-uncommitted.snappy.parquet"))
    assert read_table(spark, layout.predictions, PREDICTION_SCHEMA).count() == committed
    raw_after = snapshot_load(spark, layout.predictions).first()
    assert raw_after.tried == raw_before.tried + 1 and raw_after.concat_rows == raw_before.concat_rows + 5
    # The same input on the same checkpoints adds no rows.
    drain_service(spark, archive_stream(spark, archive), model, layout)
    assert read_table(spark, layout.predictions, PREDICTION_SCHEMA).count() == committed


def test_rows_without_attacks_are_secure(spark):
    from tests.test_files import prediction_rows

    calm = prediction_rows(spark, 12)
    assert reports.dashboard(calm).first().status == "secure"
    assert reports.incidents(calm).count() == 0
    noisy = calm.withColumn("prediction", F.lit(1.0))
    board = reports.dashboard(noisy).first()
    assert (board.blocked_threats, board.status) == (12, "attack_detected")


def test_date_partitioned_tables_read_the_same_and_prune(spark, archive, model, scratch):
    from connwatch.streaming.sinks import read_days, read_table

    plain = Layout(os.path.join(scratch, "plain"))
    dated = Layout(os.path.join(scratch, "dated"))
    drain_service(spark, archive_stream(spark, archive), model, plain)
    drain_service(spark, archive_stream(spark, archive), model, dated, partition_by_date=True)
    a = read_table(spark, plain.predictions, PREDICTION_SCHEMA)
    b = read_table(spark, dated.predictions, PREDICTION_SCHEMA)
    assert b.columns == PREDICTION_COLUMNS
    assert rows_without_time(a) == rows_without_time(b)
    assert any(d.startswith("date=") for d in os.listdir(dated.predictions))
    q = read_table(spark, dated.quarantine, PREDICTION_SCHEMA)
    assert rows_without_time(q) == rows_without_time(reports.attacks(b))
    day = b.select(F.to_date("timestamp").alias("d")).first().d
    one_day = read_days(spark, dated.predictions, PREDICTION_SCHEMA, day, day)
    assert one_day.count() == b.where(F.to_date("timestamp") == F.lit(day)).count()
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    none = read_days(spark, dated.predictions, PREDICTION_SCHEMA, "1999-01-01", "1999-01-02")
    assert none.count() == 0


def test_starting_offsets_per_partition(spark, archive):
    from connwatch.sources.topic import _at_or_after, _start_offsets

    batch = spark.read.schema(TOPIC_SCHEMA).parquet(archive).where(F.col("topic") == "network_traffic")
    ends = {r.partition: r.o for r in batch.groupBy("partition").agg(F.max("offset").alias("o")).collect()}
    spec = json.dumps({"network_traffic": {"0": 5, "1": -1, "2": -2}})
    kept = batch.where(_at_or_after(_start_offsets(batch, "network_traffic", spec)))
    per = {r.partition: (r.n, r.lo) for r in kept.groupBy("partition").agg(
        F.count("*").alias("n"), F.min("offset").alias("lo")).collect()}
    assert per[0][1] == 5
    assert 1 not in per
    assert per[2][0] == batch.where(F.col("partition") == 2).count()
    assert ends[1] >= 0


def test_run_service_raises_the_error_of_a_failed_query(spark, scratch):
    from pyspark.errors import StreamingQueryException

    from connwatch.streaming.service import run_service
    from tests.test_lines import CLEAN, with_token

    # Made-up training lines with both classes, and an archive holding a corrupt file.
    lines = [with_token(with_token(CLEAN, 4, str(100 + i)), 41, "normal" if i % 2 else "smurf")
             for i in range(40)]
    train = spark.createDataFrame([(i, "t.csv", i + 1, t) for i, t in enumerate(lines)], LINE_SCHEMA)
    folder = os.path.join(scratch, "topic")
    os.makedirs(folder)
    with open(os.path.join(folder, "broken.parquet"), "wb") as f:
        f.write(b"this is not parquet")
    layout = Layout(os.path.join(scratch, "svc"))
    with pytest.raises(StreamingQueryException):
        run_service(spark, train, archive_stream(spark, folder), layout,
                    ForestParams(num_trees=2), trigger=None)
    assert not any(q.isActive for q in spark.streams.active)


def test_stopping_a_query_over_an_empty_source_does_not_wait(spark, scratch):
    import time

    from connwatch.streaming.restart import stop_after_commits
    from connwatch.streaming.sinks import start_table_sink

    folder = os.path.join(scratch, "empty")
    os.makedirs(folder)
    q = start_table_sink(archive_stream(spark, folder), os.path.join(scratch, "out"),
                         os.path.join(scratch, "ck"))
    start = time.monotonic()
    stop_after_commits(q, 1, timeout=120)
    assert not q.isActive and time.monotonic() - start < 60


def test_alerts_are_not_repeated_across_a_restart(spark, archive, model, scratch):
    from connwatch.streaming.restart import drain, stop_after_commits
    from connwatch.streaming.scoring import start_alerts, start_scoring
    from connwatch.streaming.sinks import read_table

    layout = Layout(os.path.join(scratch, "alerts"))
    drain(start_scoring(archive_stream(spark, archive, max_files_per_trigger=1), model, layout,
                        {"availableNow": True}))
    first = start_alerts(spark, layout)
    stop_after_commits(first, 1, timeout=120, stop_when_idle=False)
    drain(start_alerts(spark, layout, trigger={"availableNow": True}))
    alerts = read_table(spark, layout.alerts, PREDICTION_SCHEMA)
    stored = read_table(spark, layout.predictions, PREDICTION_SCHEMA)
    assert sorted(map(str, alerts.collect())) == sorted(map(str, reports.attacks(stored).collect()))


def test_running_accuracy_continues_after_a_restart(spark, archive, model, scratch):
    from connwatch.streaming.restart import drain, stop_after_commits
    from connwatch.streaming.scoring import start_accuracy, start_scoring
    from connwatch.streaming.sinks import read_table

    layout = Layout(os.path.join(scratch, "acc"))
    messages = archive_stream(spark, archive, max_files_per_trigger=1)
    first = start_scoring(messages, model, layout)
    stop_after_commits(first, 1, timeout=120, stop_when_idle=False)
    drain(start_accuracy(spark, layout, trigger={"availableNow": True}))
    partial = read_latest(spark, layout.accuracy, ACCURACY_SCHEMA).first().live_accuracy
    drain(start_scoring(messages, model, layout, {"availableNow": True}))
    drain(start_accuracy(spark, layout, trigger={"availableNow": True}))
    final = read_latest(spark, layout.accuracy, ACCURACY_SCHEMA).first().live_accuracy
    stored = read_table(spark, layout.predictions, PREDICTION_SCHEMA)
    assert partial is not None
    assert final == pytest.approx(reports.accuracy(stored).first().live_accuracy, abs=1e-12)


def test_messages_that_arrive_while_stopped_are_read_after_a_latest_start(spark, scratch):
    from connwatch.schemas import TOPIC_SCHEMA
    from connwatch.sources.topic import archive_stream
    from connwatch.streaming.restart import drain
    from connwatch.streaming.sinks import start_table_sink

    def arrive(*offsets):
        rows = [("network_traffic", 0, o, None, None, None, 0) for o in offsets]
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(f"{scratch}/topic")

    def run():
        stream = archive_stream(spark, f"{scratch}/topic", starting="latest", position=f"{scratch}/start")
        drain(start_table_sink(stream.select("offset"), f"{scratch}/out", f"{scratch}/checkpoint",
                               {"availableNow": True}))

    arrive(0, 1)
    run()
    arrive(2, 3)
    run()
    arrive(4)
    run()
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/out").collect()) == [2, 3, 4]


def test_result_log_stays_small(spark, scratch):
    import os

    from connwatch.streaming.restart import drain
    from connwatch.streaming.sinks import read_latest, start_result_log

    for i in range(6):
        spark.range(i, i + 1).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    total = stream.groupBy().count()
    drain(start_result_log(total, f"{scratch}/log", f"{scratch}/checkpoint", {"availableNow": True}, keep=2))
    assert len([x for x in os.listdir(f"{scratch}/log") if x.startswith("batch_id=")]) == 2
    assert read_latest(spark, f"{scratch}/log", total.schema).first()[0] == 6


def test_a_late_service_is_stopped_restarted_and_made_complete(spark, archive, scratch):
    """The training lines are made up; the service runs by its command line."""
    from connwatch.__main__ import main
    from connwatch.streaming.scoring import read_predictions
    from connwatch.streaming.sinks import read_table
    from tests.test_lines import CLEAN, with_token

    os.makedirs(f"{scratch}/train")
    with open(f"{scratch}/train/a.csv", "w") as f:
        f.writelines(with_token(with_token(CLEAN, 4, str(100 + i)), 41, "normal" if i % 2 else "smurf") + "\n"
                     for i in range(40))
    messages = spark.read.schema(TOPIC_SCHEMA).parquet(archive)

    def arrive(part):
        rows = messages.where((F.col("timestamp") >= T0 + dt.timedelta(seconds=100 * part))
                              & (F.col("timestamp") < T0 + dt.timedelta(seconds=100 * part + 100)))
        rows.write.mode("append").parquet(f"{scratch}/topic")

    layout = Layout(f"{scratch}/svc")
    places = ["--archive", f"{scratch}/topic", "--root", layout.root]
    for part in (0, 1, 3):
        arrive(part)
        if part == 1:
            arrive(2)
        totals = main(["serve", "--training", f"{scratch}/train", "--until-consumed", *places]).first()
        assert part or totals.scanned == 0 and totals.live_accuracy is None
    decoded = decode.decode_messages(decode.subscribe(messages))
    early = decode.decode_messages(decode.subscribe(messages.where(F.col("timestamp") < T0 + dt.timedelta(seconds=100))))
    assert totals.training_rows == 40 and totals.scanned == decoded.count() - early.count()
    before = sorted(map(str, read_predictions(spark, layout).collect()))
    for _ in range(2):
        added = main(["score-missed", *places])
        assert sorted((r.partition, r.offset) for r in added.collect()) == sorted(
            (r.partition, r.offset) for r in early.collect())
        stored = read_predictions(spark, layout)
        fields = ["duration", "protocol_type", "src_bytes", "dst_bytes", "label"]
        assert sorted(map(str, stored.select(fields).collect())) == sorted(map(str, decoded.select(fields).collect()))
        left = sorted(map(str, stored.collect()))
        assert all(x in left for x in before)
        checked = reports.reconcile(stored, read_table(spark, layout.quarantine, PREDICTION_SCHEMA)).first()
        assert checked.missing_rows == checked.extra_rows == 0 and checked.quarantine_rows > 0
        live = read_latest(spark, layout.accuracy, ACCURACY_SCHEMA).first().live_accuracy
        assert live == pytest.approx(reports.accuracy(stored).first().live_accuracy, abs=1e-12)


def test_scoring_missed_messages_needs_a_stored_start(spark, archive, scratch):
    from connwatch.sources.topic import skipped_stream

    with pytest.raises(ValueError, match="no start position"):
        skipped_stream(spark, archive, f"{scratch}/start")


def test_copies_count_once_with_little_state(spark, scratch):
    """The archive is made up: 60,000 messages of two partitions in three files that repeat each other's end."""
    from connwatch.operators.partitioning import first_deliveries
    from connwatch.streaming.restart import drain
    from connwatch.streaming.sinks import start_table_sink

    def write(first, last):
        rows = spark.range(first, last).selectExpr("int(id % 2) partition", "id div 2 + 9000000000 offset", "if(id % 3 = 0, null, 7) label")
        rows.union(rows.where("offset % 50 = 0")).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    for first in (0, 15_000, 40_000):
        write(first, first + 20_000)
    stream = spark.readStream.schema("partition int, offset long, label int").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    query = start_table_sink(first_deliveries(stream), f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True})
    drain(query)
    found = spark.read.parquet(f"{scratch}/out")
    assert found.count() == found.distinct().count() == 55_000
    assert found.where("label is null").count() == sum(i % 3 == 0 for i in [*range(35_000), *range(40_000, 60_000)])
    assert sum(x["numRowsTotal"] for x in query.lastProgress["stateOperators"]) < 10


def test_state_is_split_no_finer_than_the_session_has_cores(spark, scratch):
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.range(50).write.parquet(f"{scratch}/in")
    rows = spark.readStream.schema("id long").parquet(f"{scratch}/in").dropDuplicates(["id"])
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    try:
        drain(start_table_sink(rows, f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True}))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [x for x in os.listdir(f"{scratch}/checkpoint/state/0") if x.isdigit()]
    assert len(parts) == cores and spark.read.parquet(f"{scratch}/out").count() == 50


def test_a_split_feed_has_few_files_for_each_delivery(spark, archive, scratch):
    feed = spark.read.schema(TOPIC_SCHEMA).parquet(archive).withColumn("delivery", F.col("offset") % 3 + 5).repartition(12)
    assert split_deliveries(feed, f"{scratch}/feed") == [5, 6, 7]
    assert spark.read.parquet(f"{scratch}/feed").count() == feed.count()
    for number in (5, 6, 7):
        assert sum(x.endswith(".parquet") for x in os.listdir(f"{scratch}/feed/delivery={number}")) <= 3
