"""A compacted copy of the prediction table: few large files by date.

Live scoring leaves a small file in every micro-batch. The compacted table takes
over the rows that were added since its last run and packs them, together with the
files of the same dates that aren't full, into files of about the target size. Full
files stay as they are, so a run costs as much as what is new.

    <table>/data/<run>/date=<day>/part-...parquet    rows, split by UTC date
    <table>/versions/<batch>                         the files that make up a version

A version exists once its list is complete, and no run changes or removes the files
of an earlier one, so readers see the old version or the new one and never a mix.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.operators.reports import compare_rows
from connwatch.schemas import PREDICTION_COLUMNS
from connwatch.sources.store import numbered, path_exists, relative_path, walk
from connwatch.streaming.restart import drain
from connwatch.streaming.scoring import prediction_stream, read_files, read_predictions
from connwatch.streaming.sinks import start_stream
from connwatch.workspace import Layout

TARGET_BYTES = 128 * 1024 * 1024
#: Files are made no larger than so many targets, so that two of them never fit into one.
FULLEST = 1.4
VERSION = "date string, path string, bytes long"

UTC_DATE = "string(to_date(to_utc_timestamp(timestamp, current_timezone())))"

Files = dict[str, list[tuple[str, int]]]


def latest_version(spark: SparkSession, table: str) -> int | None:
    """The number of the newest complete version."""
    versions = f"{table}/versions"
    return next((n for n in numbered(spark, versions) if path_exists(spark, f"{versions}/{n}/_SUCCESS")), None)


def version_files(spark: SparkSession, table: str, version: int | None) -> DataFrame:
    """Date, path and size of the files of a version."""
    if version is None:
        return spark.createDataFrame([], VERSION)
    return spark.read.schema(VERSION).parquet(f"{table}/versions/{version}")


def read_compacted(spark: SparkSession, layout: Layout, first: dt.date | str | None = None,
                   last: dt.date | str | None = None) -> DataFrame:
    """The compacted table as of its latest version; with ``first`` or ``last``, only files of those UTC dates."""
    files = version_files(spark, layout.compacted, latest_version(spark, layout.compacted))
    if first is not None:
        files = files.where(F.col("date") >= str(first))
    if last is not None:
        files = files.where(F.col("date") <= str(last))
    return read_files(spark, layout.compacted, [r.path for r in files.select("path").collect()])


def write_packed(rows: DataFrame, sizes: dict[str, float], table: str, target: int) -> Files:
    """Write rows by date into files of about equal size, given how many bytes each date takes."""
    spark, folder = rows.sparkSession, f"{table}/data/{uuid.uuid4().hex}"
    parts, places = 0, []
    for date, size in sizes.items():
        own = max(1, math.ceil(size / (FULLEST * target)))
        places += [F.lit(date), F.struct(F.lit(parts).alias("first"), F.lit(own).alias("own"))]
        parts += own
    place = F.element_at(F.create_map(*places), F.col("date"))
    dealt = place.first + F.pmod(F.monotonically_increasing_id(), place.own)
    (rows.withColumn("date", F.expr(UTC_DATE)).withColumn("_part", dealt.cast("int"))
     .repartitionById(parts, "_part").drop("_part").write.partitionBy("date").parquet(folder))
    files = defaultdict(list)
    for path, size in walk(spark, folder):
        name = relative_path(path, table)
        if name.endswith(".parquet"):
            files[name.split("/date=")[1].split("/")[0]].append((name, size))
    return files


def crowded(files: list[tuple[str, int]], target: int) -> bool:
    """Whether two files would fit into one of the target size."""
    return sum(sorted(size for _, size in files)[:2]) <= target and len(files) > 1


def add_batch(batch: DataFrame, number: int, table: str, target: int) -> None:
    """Publish version ``number``: the one before it and the rows of ``batch``.

    A batch that is run again after a failure starts over, unless its version is complete.
    """
    spark = batch.sparkSession
    before = latest_version(spark, table)
    if before is not None and before >= number:
        return
    read = batch.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes"))
    read = read.agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")).first()
    if not read.rows:
        return
    # One row for each day.
    new = {r.date: r["count"] * read.bytes / read.rows for r in batch.groupBy(F.expr(UTC_DATE).alias("date")).count().collect()}
    known = version_files(spark, table, before)
    files: Files = defaultdict(list)
    for r in known.where(F.col("date").isin(*new)).collect():
        files[r.date].append((r.path, r.bytes))

    def take(dates) -> tuple[list[str], dict[str, int]]:
        """Take the files that aren't full out of some dates: their paths and their bytes by date."""
        paths, sizes = [], {}
        for date in dates:
            loose = [x for x in files[date] if x[1] < target]
            files[date] = [x for x in files[date] if x[1] >= target]
            paths += [path for path, _ in loose]
            sizes[date] = sum(size for _, size in loose)
        return paths, sizes

    paths, sizes = take(new)
    rows = batch.select(*PREDICTION_COLUMNS).unionByName(read_files(spark, table, paths))
    made = write_packed(rows, {date: new[date] + sizes[date] for date in new}, table, target)
    while True:
        for date, own in made.items():
            files[date] += own
        # Large files hold the same rows in fewer bytes than small ones, so some may come out too small.
        again = [date for date, own in files.items() if crowded(own, target)]
        if not again:
            break
        paths, sizes = take(again)
        made = write_packed(read_files(spark, table, paths), sizes, table, target)
    changed = [(date, *x) for date, own in files.items() for x in own]
    version = known.where(~F.col("date").isin(*new)).union(spark.createDataFrame(changed, VERSION))
    version.coalesce(1).write.mode("overwrite").parquet(f"{table}/versions/{number}")


def compact_predictions(spark: SparkSession, layout: Layout, target_bytes: int = TARGET_BYTES) -> None:
    """Bring the compacted table up to date with the prediction table.

    It holds the same rows, split by the UTC date of ``timestamp``. No file exceeds
    twice ``target_bytes``, and no two files of a date would fit into it together.
    Verdicts are those that live scoring gave, also where a newer model has replaced them.
    Live scoring and readers of either table may go on meanwhile.
    """
    new = prediction_stream(spark, layout, metadata=("file_path", "file_size"))
    writer = (new.writeStream.queryName("compacted")
              .foreachBatch(lambda batch, number: add_batch(batch, number, layout.compacted, target_bytes))
              .option("checkpointLocation", layout.checkpoint("compacted")))
    drain(start_stream(writer, spark, {"availableNow": True}))


def compaction_report(spark: SparkSession, layout: Layout) -> DataFrame:
    """One row: the rows of both tables, those without a match in the other, and the files with rows."""
    live, compacted = read_predictions(spark, layout), read_compacted(spark, layout)

    def files(table: DataFrame):
        return table.select(F.input_file_name().alias("file")).distinct().agg(F.count(F.lit(1))).scalar()

    return compare_rows(live, compacted).select(
        F.col("left_rows").alias("prediction_rows"), F.col("right_rows").alias("compacted_rows"),
        "missing_rows", "extra_rows", files(live).alias("files_before"), files(compacted).alias("files_after"))
