"""Partitioning helpers, and dropping repeats where rows are or as a stream goes on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROWS_PER_PART = 1_000_000


def fit_parts(rows: int) -> int:
    """How many parts to fit a model in: 16, and more as the rows grow, whatever the cluster."""
    return max(16, -(-rows // ROWS_PER_PART))


def in_fixed_parts(rows: DataFrame, parts: int) -> DataFrame:
    """Rows dealt by ``line_id`` into so many ordered parts, whatever their splits were.

    What is fitted on them is then the same on any cluster. Rows without a
    ``line_id`` stay as they are.
    """
    if "line_id" not in rows.columns:
        return rows
    return rows.repartition(parts, "line_id").sortWithinPartitions("line_id")


#: Neighbouring offsets whose bits share one state entry.
OFFSETS_PER_ENTRY = 1 << 14


def first_deliveries(rows: DataFrame) -> DataFrame:
    """A stream's rows without those whose ``partition`` and ``offset`` came before.

    The state is one bit for each offset seen, kept in entries of
    ``OFFSETS_PER_ENTRY`` neighbours, so a long archive takes a few hundredths of
    the state that an entry for each message would.
    """
    names, span = rows.columns, OFFSETS_PER_ENTRY

    # Shipped to the workers by value, like the function in ``local_distinct``.
    def unseen(key, parts, state):
        import numpy as np

        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(span, np.uint8)
        for part in parts:
            place = part["offset"] % span
            yield part.loc[(seen[place] == 0) & ~place.duplicated(), names]
            seen[place] = 1
        state.update((np.packbits(seen).tobytes(),))

    return rows.withColumn("_entry", F.expr(f"offset div {span}")).groupBy("partition", "_entry").applyInPandasWithState(
        unseen, rows.schema, "seen binary", "append", "NoTimeout")


def local_distinct(df: DataFrame) -> DataFrame:
    """Drop rows repeated within each Arrow batch of a partition, without a shuffle.

    A stream's de-duplication has no map-side combine: every copy of a row
    travels to the task that owns its key. Collapsing repeats where they are
    read first bounds what a heavily repeated row can send through the
    shuffle to one row per batch. Works on batch and streaming DataFrames;
    the result is the same rows with repeats removed, not necessarily all of
    them.
    """

    # Defined here so it is shipped to the Python workers by value: they need
    # only pyarrow, not this package, on their import path.
    def distinct_batches(batches):
        import pyarrow as pa

        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate([]).to_batches()

    return df.mapInArrow(distinct_batches, df.schema)
