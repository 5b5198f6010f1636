"""Connector settings and their failure when a connector is absent."""

from __future__ import annotations

import pytest

from connwatch.sources.store import s3a_settings
from connwatch.sources.topic import ConnectorMissing, kafka_options, kafka_stream


def test_kafka_options():
    opts = kafka_options("broker:29092")
    assert opts == {"kafka.bootstrap.servers": "broker:29092", "subscribe": "network_traffic",
                    "startingOffsets": "latest", "failOnDataLoss": "false"}
    opts = kafka_options("b:1", "t", "earliest", True, 500)
    assert opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "true"
    assert opts["maxOffsetsPerTrigger"] == "500"


def test_missing_kafka_connector_is_reported(spark):
    try:
        kafka_stream(spark, "localhost:1")
    except ConnectorMissing as exc:
        assert "spark-sql-kafka" in str(exc)
    else:
        pytest.skip("a Kafka connector is on the classpath")


def test_s3a_settings_hold_no_credentials():
    conf = s3a_settings("http://store:9000")
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert not any("key" in k for k in conf)


def test_shared_folder_comes_from_the_session(spark):
    from connwatch.workspace import Layout, new_root, shared_folder

    folder = shared_folder(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_root(spark, "job"), new_root(spark, "job")
    assert a != b and a.startswith(folder)
    layout = Layout(a)
    assert layout.checkpoint("predictions") == f"{a}/checkpoints/predictions"
    assert layout.model == f"{a}/models/rf-model"


def test_local_distinct_drops_repeats_within_a_partition(spark):
    from connwatch.operators.partitioning import local_distinct

    rows = [(1, 2, None, "a")] * 50 + [(1, 3, 5, None)] * 3 + [(2, 3, 5, "b")]
    df = spark.createDataFrame(rows, "p int, o long, l int, s string").coalesce(1)
    out = local_distinct(df)
    assert out.schema == df.schema
    got = sorted(out.collect(), key=lambda r: (r.p, r.o))
    assert [tuple(r) for r in got] == [(1, 2, None, "a"), (1, 3, 5, None), (2, 3, 5, "b")]


def test_publishing_without_the_connector_is_reported(spark):
    from connwatch.streaming.replay import publish

    frame = spark.createDataFrame([(None, b"{}")], "key binary, value binary")
    try:
        publish(frame, "localhost:1")
    except ConnectorMissing as exc:
        assert "spark-sql-kafka" in str(exc)
    else:
        pytest.skip("a Kafka connector is on the classpath")


def test_python_steps_run_where_workers_cannot_import_the_package(tmp_path):
    import os
    import subprocess
    import sys
    import textwrap

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "run.py"
    script.write_text(textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        from connwatch.operators.partitioning import local_distinct
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.ui.showConsoleProgress", "false").getOrCreate())
        df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string").coalesce(1)
        print(sorted(tuple(r) for r in local_distinct(df).collect()))
        spark.stop()
    """))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, str(script)], cwd=str(tmp_path), env=env,
                         capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "[(1, 'a'), (2, 'b')]" in out.stdout


def test_cluster_session_without_shared_folder_is_refused():
    from connwatch.workspace import NoSharedFolder, shared_folder

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://cluster:7077"

        def getConf(self):
            return Conf()

    class Session:
        # A stand-in for a cluster session, made up for the test.
        conf = Conf()
        sparkContext = Context()

    with pytest.raises(NoSharedFolder):
        shared_folder(Session())
