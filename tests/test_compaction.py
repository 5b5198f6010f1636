"""The compacted prediction table: no row changes, files fill up, and readers see whole versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from connwatch.schemas import PREDICTION_SCHEMA
from connwatch.streaming import compaction
from connwatch.streaming.restart import drain
from connwatch.streaming.scoring import read_predictions
from connwatch.streaming.sinks import start_table_sink
from connwatch.workspace import Layout

TARGET = 20_000


@pytest.fixture
def layout(scratch):
    return Layout(f"{scratch}/svc")


def add_predictions(spark, layout, first, rows, files=4):
    """Let a stream add made-up rows, some of them equal, to the prediction table; the days end at midnight UTC."""
    start = dt.datetime(2026, 3, 2, 20, tzinfo=dt.timezone.utc)
    made = [(i % 3, "tcp", i // 2, None, 1, start + dt.timedelta(minutes=i // 2), [float(i // 2)], [6.0, 4.0], [0.6, 0.4], 0.0)
            for i in range(first, first + rows)]
    incoming = f"{layout.root}/incoming"
    spark.createDataFrame(made, PREDICTION_SCHEMA).repartition(files).write.mode("append").parquet(incoming)
    stream = spark.readStream.schema(PREDICTION_SCHEMA).parquet(incoming)
    drain(start_table_sink(stream, layout.predictions, layout.checkpoint("predictions"), {"availableNow": True}))


def check_files(spark, layout):
    number = compaction.latest_version(spark, layout.compacted)
    by_date = defaultdict(list)
    for r in compaction.version_files(spark, layout.compacted, number).collect():
        by_date[r.date].append(r.bytes)
        stored = compaction.read_files(spark, layout.compacted, [r.path])
        assert {str(x.timestamp.astimezone(dt.timezone.utc).date()) for x in stored.collect()} == {r.date}
    for sizes in by_date.values():
        assert max(sizes) <= 2 * TARGET and (len(sizes) == 1 or sum(sorted(sizes)[:2]) > TARGET)
    return by_date


def test_both_tables_hold_the_same_rows_after_every_run(spark, layout):
    assert compaction.read_compacted(spark, layout).count() == 0
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for first, rows in [(0, 30), (30, 9000), (9030, 50)]:
            add_predictions(spark, layout, first, rows, files=7)
            for _ in range(2):
                compaction.compact_predictions(spark, layout, TARGET)
                report = compaction.compaction_report(spark, layout).first()
                assert report.prediction_rows == report.compacted_rows == first + rows
                assert report.missing_rows == report.extra_rows == 0
        by_date = check_files(spark, layout)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert report.files_after == sum(map(len, by_date.values())) < report.files_before
    assert len(by_date) > 2 and max(map(len, by_date.values())) >= 1
    day = sorted(by_date)[1]
    assert 0 < compaction.read_compacted(spark, layout, day, day).count() < report.compacted_rows


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark, layout, monkeypatch):
    add_predictions(spark, layout, 0, 100)
    compaction.compact_predictions(spark, layout, TARGET)
    add_predictions(spark, layout, 100, 100)
    written = compaction.write_packed

    def fail_after_writing(*args):
        written(*args)
        assert compaction.read_compacted(spark, layout).count() == 100
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(compaction, "write_packed", fail_after_writing)
    with pytest.raises(StreamingQueryException):
        compaction.compact_predictions(spark, layout, TARGET)
    assert compaction.read_compacted(spark, layout).count() == 100
    monkeypatch.setattr(compaction, "write_packed", written)
    compaction.compact_predictions(spark, layout, TARGET)
    assert compaction.read_compacted(spark, layout).exceptAll(read_predictions(spark, layout)).count() == 0
    assert compaction.read_compacted(spark, layout).count() == 200


def test_a_date_with_many_rows_gets_several_full_files(spark, layout):
    made = spark.range(60_000).selectExpr(
        "int(id) duration", "'tcp' protocol_type", "int(xxhash64(id) % 1000000) src_bytes", "int(id % 7) dst_bytes", "1 label",
        "timestamp'2026-03-02 12:00:00' timestamp", "array(rand(1)) features", "array(rand(2)) rawPrediction",
        "array(0.5D) probability", "1.0D prediction").repartition(9)
    made.write.parquet(f"{layout.root}/incoming")
    stream = spark.readStream.schema(PREDICTION_SCHEMA).parquet(f"{layout.root}/incoming")
    drain(start_table_sink(stream, layout.predictions, layout.checkpoint("predictions"), {"availableNow": True}))
    compaction.compact_predictions(spark, layout, TARGET)
    assert min(map(len, check_files(spark, layout).values())) > 20
    assert compaction.compaction_report(spark, layout).first()[:4] == (60_000, 60_000, 0, 0)


def test_compaction_uses_no_more_parts_than_the_session_has_cores(spark, layout, monkeypatch):
    used, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(compaction, "add_batch", lambda batch, *_: used.append(
        int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    add_predictions(spark, layout, 0, 10)
    spark.conf.set("spark.sql.shuffle.partitions", 1000)
    try:
        compaction.compact_predictions(spark, layout, TARGET)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert used == [spark.sparkContext.defaultParallelism]
