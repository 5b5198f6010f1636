"""Fixity audit of web archives: find damaged WARC records by comparing hash trees.

Every record of an archive is hashed, then the records of each offset range, and
so on over ever wider ranges up to the archive's root.  Two replicas with equal
roots are the same; below unequal ones only the ranges that differ are opened,
down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connwatch.workspace import shared_folder

#: Bytes that the lowest ranges cover, and ranges joined at each further level.
RANGE_BYTES, FANOUT, LEVELS = 1 << 18, 32, 3


def archive_pages(pages: DataFrame, pages_per_archive: int = 500, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """The pages as WARC resource records of a ``date``: ``archive``, ``offset``, ``page_id``, ``record``.

    An archive holds the pages of a range of ids in order, each record beginning
    where the last one ends.  A null address or page is written as empty.
    """
    body = F.coalesce("html", F.lit(""))
    url = F.coalesce("url", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    records = pages.select(
        F.format_string("pages-%08d.warc", F.floor(F.col("page_id") / pages_per_archive)).alias("archive"),
        "page_id",
        F.concat(head, body, F.lit("\r\n\r\n")).alias("record"),
    )
    before = Window.partitionBy("archive").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0))
    return records.select("archive", offset.alias("offset"), "page_id", "record")


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of a replica's tree from records to root: ``archive``, ``node`` and ``hash``.

    The lowest level has a node for each offset, the next one for each range of
    ``RANGE_BYTES``, and so on; the last has one for each archive.  Records that
    claim the same offset have their hashes side by side, in order.  Every level is
    written once, so that none is worked out again for those above it.
    """
    def joined(nodes: DataFrame, node) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct("node", "hash")))
        text = F.array_join(F.transform(parts, lambda x: F.concat_ws(":", x.node.cast("string"), x.hash)), " ")
        return nodes.groupBy("archive", node.alias("_node")).agg(F.sha2(text, 256).alias("hash")).withColumnRenamed("_node", "node")

    shared_folder(records.sparkSession)
    hashed = records.select("archive", F.col("offset").alias("node"), F.sha2(F.coalesce("record", F.lit("")), 256).alias("hash"))
    hashes = F.array_join(F.sort_array(F.collect_list("hash")), " ").alias("hash")
    levels = [hashed.groupBy("archive", "node").agg(hashes).checkpoint()]
    for level in range(LEVELS):
        width = RANGE_BYTES if level == 0 else FANOUT
        levels.append(joined(levels[-1], F.expr(f"node div {width}")).checkpoint())
    return [*levels, joined(levels[-1], F.lit(0).cast("long"))]


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The offsets at which two replicas of an archive collection differ.

    Both have ``archive``, ``offset`` and ``record``; further columns are
    ignored.  Returns ``archive``, ``offset`` and both hashes, of which one is
    null where a replica has no record at that offset.  A null record counts as
    an empty one.  Equal or empty collections give no rows.
    """
    trees = zip(reversed(hash_tree(original)), reversed(hash_tree(replica)))
    widths = [None, *[FANOUT] * (LEVELS - 1), RANGE_BYTES]
    differing = None
    for level, (ours, theirs) in enumerate(trees):
        if differing is not None:
            width = widths[level - 1]
            parent = F.expr(f"node div {width}") if width else F.lit(0).cast("long")
            opened = differing.select("archive", F.col("node").alias("_parent"))
            ours, theirs = (
                x.withColumn("_parent", parent).join(opened, ["archive", "_parent"], "left_semi").drop("_parent")
                for x in (ours, theirs)
            )
        differing = (
            ours.withColumnRenamed("hash", "original_sha256")
            .join(theirs.withColumnRenamed("hash", "replica_sha256"), ["archive", "node"], "full_outer")
            .where(~F.col("original_sha256").eqNullSafe(F.col("replica_sha256")))
        )
    return differing.withColumnRenamed("node", "offset")
