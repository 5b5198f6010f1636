"""Object-store access: connection settings and folder listings."""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import islice
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def s3a_settings(endpoint: str, path_style: bool = True, ssl: bool = False) -> dict[str, str]:
    """Spark settings for an S3-compatible store reached at ``endpoint``.

    Credentials are left to Hadoop's provider chain (environment, instance
    profile, credential files), so none is ever written into code or config.
    Apply with ``SparkSession.builder.config(map=...)`` and use ``s3a://``
    paths for models, tables and checkpoints alike.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(bool(path_style)).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(bool(ssl)).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its filesystem."""
    hpath, fs = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders right in ``folder``; none if it is missing."""
    hpath, fs = _filesystem(spark, folder)
    return [x.getPath().getName() for x in fs.listStatus(hpath)] if fs.exists(hpath) else []


def numbered(spark: SparkSession, folder: str) -> list[int]:
    """The numbers that name entries of ``folder``, latest first."""
    return sorted((int(x) for x in names_in(spark, folder) if x.isdigit()), reverse=True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, and those above it, unless it exists."""
    hpath, fs = _filesystem(spark, path)
    fs.mkdirs(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder and all it holds; only for folders that the caller has made itself."""
    hpath, fs = _filesystem(spark, path)
    fs.delete(hpath, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder."""
    hpath, fs = _filesystem(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def literal_path(path: str) -> str:
    """``path`` with its glob characters escaped, to name just that file when reading."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path``, recursively, with size and modification time (``path, length, modified``).

    The listing is Spark's own file index (distributed for large folder trees)
    and the file contents are never read. Like every Spark file source it
    leaves out names beginning with ``_`` or ``.`` and zero-byte files; use
    :func:`first_files_under` when those must be seen.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
              .select("path", "length", F.col("modificationTime").alias("modified")))
    return listed


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Changes when a file under ``path`` is added, removed or rewritten; reads the listing, not the files."""
    return tuple(list_files(spark, literal_path(path)).agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modified"))).first())


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Path and size of every file under ``folder``, in code-point order of the paths.

    Shows the folder as it is, side files and hidden files included. Each folder is
    listed once its turn comes, so a reader that stops early leaves the later ones
    unlisted. A missing folder has no files.
    """
    hpath, fs = _filesystem(spark, folder)
    if is_instance_of(spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
        fs = fs.getRawFileSystem()  # the other one hides checksum files
    if not fs.exists(hpath):
        return
    waiting = [(hpath.toString(), fs.getFileStatus(hpath))]
    while waiting:
        path, status = heapq.heappop(waiting)
        if not status.isDirectory():
            yield path, status.getLen()
            continue
        for inside in fs.listStatus(status.getPath()):
            heapq.heappush(waiting, (inside.getPath().toString(), inside))


def first_files_under(spark: SparkSession, path: str, suffix: str, n: int) -> list[str]:
    """The ``n`` smallest file paths under ``path`` that end in ``suffix``; folders behind them aren't listed."""
    return list(islice((name for name, _ in walk(spark, path) if name.endswith(suffix)), n))


def relative_path(path: str, folder: str) -> str:
    """``path`` as seen from ``folder``; either may be a URI, as Spark's readers name files."""
    inside, above = (unquote(urlsplit(x).path) if re.match("[a-z0-9+.-]+:/", x) else x for x in (path, folder))
    return inside.removeprefix(above.rstrip("/")).lstrip("/")


def visible_copies(spark: SparkSession, paths: list[str], folder: str) -> dict[str, str]:
    """Where Spark's readers can read each file: as it is, or a copy in ``folder`` if its name hides it from them."""
    places = {}
    for number, path in enumerate(paths):
        places[path] = path
        if path.rsplit("/", 1)[-1][:1] in "._":
            places[path] = f"{folder}/{number}-{path.rsplit('/', 1)[-1]}"
            (source, ours), (target, theirs) = _filesystem(spark, path), _filesystem(spark, places[path])
            copy = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy
            copy(ours, source, theirs, target, False, spark.sparkContext._jsc.hadoopConfiguration())
    return places
