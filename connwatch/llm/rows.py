"""Running plain Python functions over the rows of a table, inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from connwatch.workspace import new_root

#: The columns of a table of documents, and their types.
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"

#: Rows turned into Python values at a time, to bound a task's memory.
SLICE = 500


def document_columns(documents: DataFrame) -> DataFrame:
    """The columns of ``DOCUMENT`` alone, in their order."""
    return documents.select(*(F.col(f.name).cast(f.dataType) for f in schema_of(DOCUMENT)))


def schema_of(ddl: str) -> T.StructType:
    """The schema that a DDL string such as ``"doc_id long, text string"`` states."""
    return T.StructType.fromDDL(ddl)


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows as read back from a new table in the shared folder, where no lost executor can take them."""
    path = new_root(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


#: 64-bit words of a sieve, which bounds what it sends to every task.
SIEVE_WORDS = 1 << 20


def sieve(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in the one column of ``wanted``, and few others, without moving any.

    Each wanted key sets one of 2^26 bits.  With many more keys than that nearly all
    rows pass, so this saves work before a join but doesn't replace it.
    """
    def place(name):
        bit = F.pmod(F.xxhash64(F.col(name)), F.lit(SIEVE_WORDS * 64))
        return F.shiftright(bit, 6).alias("_word"), F.expr("shiftleft(1L, int(_bit % 64))"), bit.alias("_bit")

    word, mask, bit = place(wanted.columns[0])
    marks = wanted.select(word, bit).groupBy("_word").agg(F.bit_or(mask).alias("_marks"))
    word, mask, bit = place(key)
    found = rows.select("*", word, bit).join(F.broadcast(marks), "_word")
    return found.where(F.col("_marks").bitwiseAND(mask) != 0).select(*rows.columns)


def map_rows(rows: DataFrame, start: Callable[[], Callable[..., tuple]], schema: str) -> DataFrame:
    """One output row for each row, made by a Python function of the row's values.

    ``start`` runs once in each task and returns that function, so that it can
    set up what the task's rows share (a vocabulary, a cache).  Rows are never
    moved between tasks, and a lost task is simply run again.
    """
    target = to_arrow_schema(schema_of(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                made = [make(*values) for values in zip(*(c.to_pylist() for c in part.columns))]
                columns = [pa.array(c, f.type) for c, f in zip(zip(*made), target)]
                yield pa.RecordBatch.from_arrays(columns, schema=target)

    return rows.mapInArrow(run, schema)


def residue(key: str, modulus: int):
    """``crc32`` of a key written as text, modulo ``modulus``: a fold that never moves."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def bounded_sample(rows: DataFrame, key: str, by: str, most: int) -> DataFrame:
    """At most ``most`` rows for each value of ``by``: those whose ``key`` hashes lowest.

    Only rows whose hash lies in a share of the range that holds about twice as
    many are ranked, so that a value with most of the rows costs no more than
    the others.  ``by`` has as few values as a model has classes, so their
    counts go to every task.
    """
    sizes = rows.groupBy(by).agg(F.count("*").alias("_size"))
    place = F.xxhash64(key) / F.lit(2.0**64) + 0.5
    low = rows.join(F.broadcast(sizes), by).where(place * F.col("_size") <= 2 * most).drop("_size")
    order = Window.partitionBy(by).orderBy(F.xxhash64(key), key)
    return low.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")
