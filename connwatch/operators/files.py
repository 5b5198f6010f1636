"""Storage reports: object inventory, data-file selection and the bounded snapshot."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.operators.reports import distinct_records, union_batches
from connwatch.sources.store import first_files_under, literal_path, relative_path, visible_copies, walk
from connwatch.workspace import new_root

PREDICTIONS_PREFIX = "predictions/"
DATA_SUFFIX = ".parquet"
SNAPSHOT_FILES = 30
PREVIEW_FILES = 5


def inventory(listing: DataFrame, prefix: str = PREDICTIONS_PREFIX) -> DataFrame:
    """Objects under ``prefix`` (exact, case-sensitive), once each, without directory markers.

    ``listing`` is a store listing (``object_name, size, last_modified,
    is_dir``). Entries listed twice are copies, so one of each is kept; the
    de-duplication combines map-side before its shuffle.
    """
    under = listing.where(F.col("object_name").startswith(F.lit(prefix)) & ~F.col("is_dir"))
    return (
        under.select(
            F.col("object_name").alias("path"),
            F.col("size").alias("length"),
            F.col("last_modified").alias("modified"),
        )
        .dropDuplicates(["path"])
    )


def data_files(files: DataFrame, suffix: str = DATA_SUFFIX) -> DataFrame:
    """Files whose path ends exactly in ``suffix`` (case-sensitive)."""
    return files.where(F.col("path").endswith(F.lit(suffix)))


def first_files(files: DataFrame, max_files: int = SNAPSHOT_FILES) -> DataFrame:
    """The ``max_files`` smallest paths in code-point order.

    Plans as a per-partition top-k merged once (TakeOrderedAndProject), so it
    never sorts the whole listing.
    """
    return files.orderBy(F.col("path").asc()).limit(max_files)


def storage_summary(files: DataFrame, suffix: str = DATA_SUFFIX,
                    preview: int = PREVIEW_FILES) -> DataFrame:
    """One row: all files, data files, and the first ``preview`` data-file names."""
    data = data_files(files, suffix)
    names = first_files(data, preview).agg(F.sort_array(F.collect_list("path")).alias("names"))
    counts = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("path").endswith(F.lit(suffix))).alias("parquet_files"),
    )
    return counts.select(
        "files", "parquet_files",
        F.coalesce(names.scalar(), F.array().cast(T.ArrayType(T.StringType()))).alias("first_five"),
    )


def read_each(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """The files that can be read, each with its own columns; broken ones are left out."""
    found = []
    for path in visible_copies(spark, paths, new_root(spark, "hidden-files")).values():
        try:
            found.append(spark.read.option("ignoreCorruptFiles", "true").parquet(literal_path(path)))
        except AnalysisException:  # no schema: zero bytes, or not Parquet inside
            continue
    return found


def snapshot_load(spark: SparkSession, folder: str, max_files: int = SNAPSHOT_FILES,
                  suffix: str = DATA_SUFFIX) -> DataFrame:
    """Read the first ``max_files`` data files of ``folder`` and count what came back.

    This is the raw-file view of a table, for diagnosing storage: it ignores the
    sink's commit log, so leftovers of failed batches are read like any file.
    Zero-byte, zero-row and unreadable files are skipped without failing.
    Rows are unioned by column name, over all columns that the files have.
    One row: files tried and read with rows, their difference, the rows read,
    and the rows left after removing rows equal in every column.
    """
    chosen = first_files_under(spark, folder, suffix, max_files)
    tables = read_each(spark, chosen)
    if not tables:
        tables = [spark.createDataFrame([], "nothing int")]
    rows = union_batches(*(table.withColumn("_file", F.lit(i)) for i, table in enumerate(tables))).persist()
    tried = F.lit(len(chosen)).cast("bigint")
    left = distinct_records(rows.drop("_file")).agg(F.count(F.lit(1)))
    return rows.agg(F.count_distinct("_file").alias("success"), F.count(F.lit(1)).alias("concat_rows")).select(
        tried.alias("tried"), "success", (tried - F.col("success")).alias("empty_or_error"),
        "concat_rows", left.scalar().alias("final_rows"))


def rows_by_file(spark: SparkSession, sizes: dict[str, int]) -> dict[str, int | None]:
    """The number of rows of each Parquet file, from its footer; None for one that can't be read.

    ``sizes`` has the files' bytes by path. Footers are read in Spark's tasks. Files
    without rows show up in no result, so the bytes of those few are looked at again.
    """
    folder = new_root(spark, "hidden-files")
    places = visible_copies(spark, [path for path, size in sizes.items() if size], folder)
    by_place = {relative_path(place, ""): path for path, place in places.items()}
    rows = dict.fromkeys(sizes, 0)
    if not places:
        return rows
    given = list(map(literal_path, places.values()))
    counted = spark.read.schema("nothing int").option("ignoreCorruptFiles", "true").parquet(*given)
    for r in counted.groupBy(F.col("_metadata.file_path").alias("path")).count().collect():
        rows[by_place[relative_path(r.path, "")]] = r["count"]
    silent = [literal_path(place) for path, place in places.items() if not rows[path]]
    if silent:
        broken = spark.read.format("binaryFile").load(silent).select("path", "content").mapInArrow(_unreadable, "path string")
        for r in broken.collect():
            rows[by_place[relative_path(r.path, "")]] = None
    return rows


def _unreadable(batches):
    """Paths of the files whose content has no Parquet footer."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    for batch in batches:
        for path, content in zip(*(c.to_pylist() for c in batch.columns)):
            try:
                pq.read_metadata(pa.BufferReader(content))
            except (pa.ArrowException, OSError):
                yield pa.RecordBatch.from_pydict({"path": [path]})


def folder_report(spark: SparkSession, folder: str, suffix: str = DATA_SUFFIX, preview: int = PREVIEW_FILES) -> DataFrame:
    """The health of a table's folder as it is on storage, every file at any depth.

    One row: all files; data files and the first ``preview`` of them by path; data
    files that are empty (no bytes or no rows), unreadable, or absent from the
    table's commit log; and the rows that readers of the table see. The names of
    all files pass through the driver, their contents don't.
    """
    sizes = dict(walk(spark, folder))
    data = {path: size for path, size in sizes.items() if path.endswith(suffix)}
    rows = rows_by_file(spark, data)
    table = spark.read.schema("nothing int").parquet(folder)
    committed = {relative_path(path, folder) for path in table.inputFiles()}
    names = [relative_path(path, folder) for path in data]
    return spark.createDataFrame(
        [(len(sizes), len(data), names[:preview], list(rows.values()).count(0), list(rows.values()).count(None),
          len({*names} - committed), table.count())],
        "files bigint, parquet_files bigint, first_five array<string>, empty_files bigint, "
        "unreadable_files bigint, uncommitted_files bigint, committed_rows bigint")
