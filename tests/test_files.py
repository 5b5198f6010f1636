"""Storage reports: listing rules, data-file suffixes, first files and the snapshot load."""

from __future__ import annotations

import datetime as dt
import os

from connwatch.operators import files
from connwatch.schemas import LISTING_SCHEMA, PREDICTION_SCHEMA

T = dt.datetime(2026, 3, 5, 12, 0, 0)


# Store listings and prediction rows below are made up for the tests.
def listing(spark, rows):
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def entry(name, size=10, is_dir=False):
    return (name, size, None if is_dir else T, None if is_dir else "abc", is_dir)


def test_inventory_prefix_markers_and_copies(spark):
    rows = [entry("predictions/", 0, True), entry("predictions/", 0, True),
            entry("predictions/part-1.parquet"), entry("predictions/part-1.parquet"),
            entry("predictions/_spark_metadata/0"), entry("Predictions/part-2.parquet"),
            entry("quarantine/part-3.parquet"), entry("predictions/a b (1) é.parquet", 0)]
    inv = files.inventory(listing(spark, rows))
    assert sorted(r.path for r in inv.collect()) == [
        "predictions/_spark_metadata/0", "predictions/a b (1) é.parquet", "predictions/part-1.parquet"]


def test_data_file_suffix_is_exact(spark):
    names = ["predictions/a.parquet", "predictions/b.PARQUET", "predictions/.c.parquet.crc",
             "predictions/d.parquet.tmp", "predictions/_temporary/0/e.parquet", "predictions/f.csv"]
    data = files.data_files(files.inventory(listing(spark, [entry(n) for n in names])))
    assert sorted(r.path for r in data.collect()) == [
        "predictions/_temporary/0/e.parquet", "predictions/a.parquet"]


def test_first_files_code_point_order_and_summary(spark):
    names = [f"predictions/p-{i:03d}.parquet" for i in range(40)] + ["predictions/Z.parquet",
                                                                      "predictions/é.parquet",
                                                                      "predictions/log"]
    inv = files.inventory(listing(spark, [entry(n) for n in names]))
    first = [r.path for r in files.first_files(files.data_files(inv), 30).collect()]
    assert first == sorted(n for n in names if n.endswith(".parquet"))[:30]
    assert first[0] == "predictions/Z.parquet"
    s = files.storage_summary(inv).first()
    assert (s.files, s.parquet_files) == (43, 42)
    assert s.first_five == sorted(n for n in names if n.endswith(".parquet"))[:5]
    none = files.storage_summary(files.inventory(listing(spark, [entry("predictions/x.log")]))).first()
    assert (none.files, none.parquet_files, none.first_five) == (1, 0, [])


def prediction_rows(spark, n, start=0):
    rows = [(i % 3, "tcp", i, 2 * i, i % 2, T, [float(i % 3), float(i), 2.0 * i], [6.0, 4.0],
             [0.6, 0.4], 0.0) for i in range(start, start + n)]
    return spark.createDataFrame(rows, PREDICTION_SCHEMA)


def test_snapshot_load_skips_bad_files(spark, scratch):
    folder = os.path.join(scratch, "predictions")
    prediction_rows(spark, 6).coalesce(1).write.parquet(folder)
    prediction_rows(spark, 4).coalesce(1).write.mode("append").parquet(folder)  # 4 repeats
    spark.createDataFrame([], PREDICTION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    open(os.path.join(folder, "zero-byte.parquet"), "wb").close()
    with open(os.path.join(folder, "corrupt.parquet"), "wb") as f:
        f.write(b"not a parquet file at all")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("ignored")
    out = files.snapshot_load(spark, folder).first().asDict()
    assert out == {"tried": 5, "success": 2, "empty_or_error": 3, "concat_rows": 10,
                   "final_rows": 6}
    capped = files.snapshot_load(spark, folder, max_files=2).first()
    assert capped.tried == 2


def test_snapshot_load_of_empty_or_missing_folder(spark, scratch):
    for folder in (scratch, os.path.join(scratch, "missing")):
        out = files.snapshot_load(spark, folder).first().asDict()
        assert out == {"tried": 0, "success": 0, "empty_or_error": 0, "concat_rows": 0,
                       "final_rows": 0}


def test_incident_log_is_latest_attacks_in_order(spark):
    from connwatch.operators import reports

    base = prediction_rows(spark, 30).toPandas()
    base["prediction"] = [1.0 if i % 3 else 0.0 for i in range(30)]
    base["timestamp"] = [T + dt.timedelta(seconds=i // 4) for i in range(30)]
    df = spark.createDataFrame(base, PREDICTION_SCHEMA)
    log = reports.incidents(df).collect()
    attacks = base[base.prediction == 1.0].sort_values(
        ["timestamp", "duration", "protocol_type", "src_bytes", "dst_bytes", "label"])
    want = attacks.tail(10)
    assert [r["Source Bytes"] for r in log] == list(want.src_bytes)
    assert all(r["Status (1=Blocked)"] == 1.0 for r in log)
    assert list(log[0].asDict()) == ["Protocol", "Source Bytes", "Dest Bytes", "Status (1=Blocked)"]
    assert reports.incidents(df.where("prediction = 0")).count() == 0


def test_listings_of_a_folder(spark, scratch):
    from connwatch.sources.store import first_files_under, list_files

    for name in ["b.parquet", "a.parquet", "_x.parquet", "c.txt", "sub/d.parquet"]:
        full = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as f:
            f.write(b"" if name == "b.parquet" else b"data")
    names = [p.rsplit("/", 1)[-1] for p in first_files_under(spark, scratch, ".parquet", 3)]
    assert names == ["_x.parquet", "a.parquet", "b.parquet"]
    assert first_files_under(spark, scratch, ".parquet", 0) == []
    listed = sorted(r.path.rsplit("/", 1)[-1] for r in list_files(spark, scratch).collect())
    assert listed == ["a.parquet", "c.txt", "d.parquet"]


def test_union_by_name_and_distinct_records(spark):
    from connwatch.operators import reports

    a = spark.createDataFrame([(1, "tcp"), (1, "tcp")], "duration int, protocol_type string")
    b = spark.createDataFrame([("udp", 7.0)], "protocol_type string, prediction double")
    u = reports.union_batches(a, b)
    assert u.columns == ["duration", "protocol_type", "prediction"]
    assert sorted(map(tuple, u.collect()), key=str) == sorted(
        [(1, "tcp", None), (1, "tcp", None), (None, "udp", 7.0)], key=str)
    assert reports.distinct_records(u).count() == 2
    assert reports.dedup_counts(u).first().asDict() == {"concat_rows": 3, "final_rows": 2}


def test_snapshot_load_takes_glob_characters_in_names_literally(spark, scratch):
    from connwatch.operators.files import snapshot_load

    spark.range(3).selectExpr("cast(id as int) duration").coalesce(1).write.parquet(f"{scratch}/made")
    part = next(x for x in os.listdir(f"{scratch}/made") if x.endswith(".parquet"))
    os.makedirs(f"{scratch}/in")
    os.link(f"{scratch}/made/{part}", f"{scratch}/in/part[1]{{a}}.parquet")
    assert snapshot_load(spark, f"{scratch}/in").first()["success"] == 1


def test_snapshot_load_counts_all_columns_and_hidden_files(spark, scratch):
    one = prediction_rows(spark, 1)
    for i, more in enumerate([1, 2]):  # equal but for a column that the table doesn't have
        one.selectExpr("*", f"{more} as more").coalesce(1).write.parquet(f"{scratch}/{i}")
    one.coalesce(1).write.parquet(f"{scratch}/2")
    os.makedirs(f"{scratch}/in/_temporary")
    for i, name in enumerate(["a.parquet", "_temporary/b.parquet", "_hidden.parquet"]):
        part = next(x for x in os.listdir(f"{scratch}/{i}") if x.endswith(".parquet"))
        os.link(f"{scratch}/{i}/{part}", f"{scratch}/in/{name}")
    assert files.snapshot_load(spark, f"{scratch}/in").first()[:] == (3, 3, 0, 3, 3)


def test_a_walk_goes_by_path_and_lists_no_folder_too_early(spark, scratch, monkeypatch):
    from connwatch.sources import store

    names = ["a.parquet", "a/z.parquet", "a/b/c.parquet", "a-1/x", ".h", "é ü.parquet", "z/y/x.parquet"]
    for name in names:
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as f:
            f.write(name)
    found = [(store.relative_path(path, scratch), size) for path, size in store.walk(spark, scratch)]
    assert found == [(x, len(x.encode())) for x in sorted(names)]
    os.chmod(f"{scratch}/z", 0)
    assert len(store.first_files_under(spark, scratch, ".parquet", 3)) == 3
    os.chmod(f"{scratch}/z", 0o755)
    assert [*store.walk(spark, f"{scratch}/missing")] == []


def test_folder_report_finds_bad_files(spark, scratch):
    """The table is made by a stream; the other files are put beside it for the test."""
    from connwatch.streaming.restart import drain
    from connwatch.streaming.sinks import start_table_sink

    rows = prediction_rows(spark, 20)
    rows.repartition(3).write.parquet(f"{scratch}/in")
    rows.limit(0).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema(rows.schema).parquet(f"{scratch}/in")
    table = f"{scratch}/a table"
    drain(start_table_sink(stream, table, f"{scratch}/checkpoint", {"availableNow": True}))
    before = files.folder_report(spark, table).first()
    assert (before.committed_rows, before.uncommitted_files, before.unreadable_files) == (20, 0, 0)
    for source, name in [(rows.limit(0), "no rows.parquet"), (rows.limit(1), "_one row.parquet")]:
        source.coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(x for x in os.listdir(f"{scratch}/{name}") if x.endswith(".parquet"))
        os.link(f"{scratch}/{name}/{part}", f"{table}/{name}")
    for name, content in [("no bytes.parquet", b""), ("text.parquet", b"PAR1 but not really"), ("x.PARQUET", b"")]:
        with open(f"{table}/{name}", "wb") as f:
            f.write(content)
    after = files.folder_report(spark, table).first()
    assert after.files == before.files + 5 == sum(len(x) for _, _, x in os.walk(table))
    assert (after.parquet_files, after.committed_rows) == (before.parquet_files + 4, 20)
    assert (after.empty_files, after.unreadable_files, after.uncommitted_files) == (before.empty_files + 2, 1, 4)
    assert after.first_five == sorted(x for x in os.listdir(table) if x.endswith(".parquet"))[:5]
