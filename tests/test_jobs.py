"""Jobs without a SQL statement, checked on the real tables by independent means."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from connwatch.plans import jobs
from tests.conftest import bag
from tests.test_model import brute_force_probability, tree_nodes


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def test_batch_scores_equal_a_walk_of_the_saved_trees(spark, small):
    scored = jobs.score_capture_batch(spark, small).collect()
    model_path, summary = jobs.trained_model(spark, small)
    trees = tree_nodes(model_path)
    assert len(trees) == summary["num_trees"] == 10
    assert scored
    for r in scored:
        want = brute_force_probability(trees, r.features)
        assert r.probability == pytest.approx(want, abs=1e-12)
        assert r.prediction == (1.0 if want[1] > want[0] else 0.0)


def test_held_out_accuracy_beats_the_majority_guess(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    acc = jobs.holdout_accuracy(spark, folder).first()
    scored = jobs.score_capture_batch(spark, folder)
    attacks = scored.where(F.col("label") == 1).count()
    majority = max(attacks, acc.scored_rows - attacks) / acc.scored_rows
    assert acc.correct_rows / acc.scored_rows == pytest.approx(acc.accuracy)
    assert acc.accuracy > majority


def test_replay_messages_decode_back_to_their_records(spark, small):
    records = {r.line_id: r for r in jobs.capture_records(spark, small).collect()}
    messages = jobs.replay_capture(spark, small).collect()
    assert len(messages) == len(records)
    for m in messages:
        body = json.loads(m.value.decode("utf-8"))
        rec = records[m.line_id]
        for name, value in body.items():
            assert value == rec[name], name
        for name in ("duration", "src_bytes", "dst_bytes"):
            if rec[name] is None:
                assert body.get(name) is None
        assert m.topic == "network_traffic" and m.key is None


def test_stream_outputs_keep_their_laws(spark, small):
    decoded = jobs.decode_messages(spark, small)
    stored = jobs.score_stream(spark, small)
    fields = ["duration", "protocol_type", "src_bytes", "dst_bytes", "label"]
    assert bag(stored.select(*fields).collect()) == bag(decoded.select(*fields).collect())
    for r in stored.collect():
        assert sum(r.rawPrediction) == pytest.approx(10.0)
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)
        assert r.features == [float(r.duration), float(r.src_bytes), float(r.dst_bytes)]
    board = jobs.dashboard_refresh(spark, small).first()
    assert board.traffic_scanned == stored.count()
    assert jobs.decode_outcomes(spark, small).first().decoded_rows == stored.count()


def _hashable(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def test_prediction_reports_equal_plain_python(spark, small):
    from collections import Counter

    stored = [_hashable(r) for r in jobs.score_stream(spark, small).collect()]
    quarantined = [_hashable(r) for r in jobs.quarantine_stream(spark, small).collect()]
    attacks = [r for r in stored if r[-1] == 1.0]
    label = 4

    dedup = jobs.prediction_dedup_counts(spark, small).first()
    assert (dedup.concat_rows, dedup.final_rows) == (len(stored), len(set(stored)))

    acc = jobs.stored_accuracy(spark, small).first().live_accuracy
    correct = sum(1 for r in stored if r[label] is not None and float(r[label]) == r[-1])
    assert acc == pytest.approx(correct / len(stored))

    board = jobs.dashboard_refresh(spark, small).first()
    assert (board.traffic_scanned, board.blocked_threats) == (len(stored), len(attacks))

    recon = jobs.quarantine_reconcile(spark, small).first()
    a, q = Counter(attacks), Counter(quarantined)
    assert recon.missing_rows == sum((a - q).values()) and recon.extra_rows == sum((q - a).values())
    assert (recon.prediction_attack_rows, recon.quarantine_rows) == (len(attacks), len(quarantined))


def test_incident_log_equals_plain_python(spark, small):
    rows = jobs.score_stream(spark, small).collect()
    attacks = [r for r in rows if r.prediction == 1.0]

    def key(r):  # ascending with nulls first, as the log orders its rows
        return (r.timestamp, r.duration, r.protocol_type is not None, r.protocol_type or "",
                r.src_bytes, r.dst_bytes, r.label is not None, r.label or 0, r.probability)

    want = sorted(attacks, key=key)[-10:]
    got = jobs.incident_log(spark, small).collect()
    assert [(g["Protocol"], g["Source Bytes"], g["Dest Bytes"]) for g in got] == \
        [(w.protocol_type, w.src_bytes, w.dst_bytes) for w in want]


def test_snapshot_load_equals_reading_the_files_directly(spark, small):
    import pyarrow.parquet as pq

    from connwatch.plans.jobs import service_layout
    from connwatch.sources.store import first_files_under

    folder = service_layout(spark, small).predictions
    chosen = first_files_under(spark, folder, ".parquet", 30)
    tables = [pq.read_table(p.replace("file:", "", 1)) for p in chosen]
    rows = [_hashable(r.values()) for t in tables for r in t.to_pylist()]
    out = jobs.snapshot_load(spark, small).first()
    assert out.tried == len(chosen)
    assert out.success == sum(1 for t in tables if t.num_rows > 0)
    assert (out.concat_rows, out.final_rows) == (len(rows), len(set(rows)))


def test_command_line_runs_a_job(data_root, tmp_path):
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    out = subprocess.run(
        [sys.executable, "-m", "connwatch", "capture_line_quality", os.path.join(data_root, "sf0.001")],
        cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    header = [c.strip() for c in out.stdout.splitlines()[1].strip("|").split("|")]
    assert header == ["lines", "kept_rows", "short_lines", "null_feature_rows", "wide_feature_rows"]


def test_verdicts_follow_the_latest_training(spark, small, scratch):
    """The second training table is made up: it calls every second kind of traffic by the other class."""
    for name in ("train_lines", "replay_lines"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = jobs.holdout_accuracy(spark, scratch).first()
    assert jobs.trained_model(spark, scratch) == jobs.trained_model(spark, scratch)
    swapped = spark.read.parquet(f"{small}/train_lines.parquet").selectExpr(
        "line_id", "file_name", "line_no",
        "case when line like '%,normal,%' then replace(line, ',normal,', ',smurf,')"
        " else regexp_replace(line, ',[a-z_]+,([0-9]+)$', ',normal,$1') end as line")
    swapped.write.mode("overwrite").parquet(f"{scratch}/train_lines.parquet")
    after = jobs.holdout_accuracy(spark, scratch).first()
    assert after.scored_rows == before.scored_rows and after.accuracy < 0.5 < before.accuracy
    model, _ = jobs.trained_model(spark, scratch)
    jobs.train_detector_job(spark, scratch)
    assert jobs.trained_model(spark, scratch)[0] != model
