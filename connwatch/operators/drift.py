"""How far live traffic has moved away from the training data, by day and measurement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connwatch.schemas import MEASUREMENTS, RATE_MEASUREMENTS, TEXT_MEASUREMENTS

# Numbers are summed up in blocks of neighbours, so that no task gets all values of a
# measurement: 65,536 whole numbers, or as many steps between a rate of 0 and of 1.
BLOCK = 65536


def value_counts(records: DataFrame, *keys: str) -> DataFrame:
    """How often each value of each measurement occurs, for each ``keys``.

    A value is a ``number`` or a ``text``; both are null for rows without one, an empty
    text included. Counts combine where the records are read, so only distinct values move.
    """
    def cell(name: str) -> Column:
        is_text = name in TEXT_MEASUREMENTS
        number = F.lit(None) if is_text else F.col(name)
        text = F.nullif(F.col(name), F.lit("")) if is_text else F.lit(None)
        return F.struct(F.lit(name).alias("measurement"), number.cast("double").alias("number"),
                        text.cast("string").alias("text"))

    cells = records.select(*keys, F.inline(F.array(*map(cell, MEASUREMENTS))))
    return cells.groupBy(*keys, "measurement", "number", "text").agg(F.count(F.lit(1)).alias("rows"))


def totals(counts: DataFrame, side: str, *keys: str) -> DataFrame:
    """Rows with and without a value, for each measurement: ``<side>_values`` and ``<side>_missing``."""
    missing = F.col("number").isNull() & F.col("text").isNull()
    return counts.groupBy(*keys, "measurement").agg(
        F.sum(F.when(missing, 0).otherwise(F.col("rows"))).alias(f"{side}_values"),
        F.sum(F.when(missing, F.col("rows")).otherwise(0)).alias(f"{side}_missing"))


def with_running_total(rows: DataFrame, keys: list[str], amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the rows of the same ``keys`` whose number is not larger."""
    blocks = rows.groupBy(*keys, "block").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(*keys, "block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "block").orderBy("number").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.join(before, [*keys, "block"]).withColumn(
        name, F.col("_before") + F.sum(amount).over(inside)).drop("_before")


def _apart(training: Column, live: Column) -> Column:
    """How far two shares are apart, times both totals: whole numbers, so no order of summing changes it."""
    def exact(c: Column) -> Column:
        return c.cast("decimal(18,0)")

    return F.abs(exact(training) * exact(F.col("live_values")) - exact(live) * exact(F.col("training_values")))


def number_distances(training: DataFrame, live: DataFrame, sizes: DataFrame) -> DataFrame:
    """The largest difference between the two cumulative shares of each date and number measurement.

    Between two neighbouring live values only the training share moves, and it only
    grows, so the difference is largest at a live value or right before one.
    """
    rate = F.col("measurement").isin(RATE_MEASUREMENTS)
    both = training.select(F.lit(None).cast("date").alias("date"), "measurement", "number",
                           F.col("rows").alias("t"), F.lit(0).cast("bigint").alias("l")).unionByName(
        live.select("date", "measurement", "number", F.lit(0).cast("bigint").alias("t"), F.col("rows").alias("l")))
    both = both.where(F.col("number").isNotNull()).withColumn(
        "block", F.floor(F.col("number") * F.when(rate, F.lit(float(BLOCK))).otherwise(F.lit(1.0 / BLOCK))))
    same = Window.partitionBy("measurement", "block").orderBy("number").rangeBetween(
        Window.currentRow, Window.currentRow)
    placed = with_running_total(both, ["measurement"], "t", "t_to").withColumn("t_at", F.sum("t").over(same))
    placed = with_running_total(placed.where(F.col("date").isNotNull()), ["date", "measurement"], "l", "l_to")
    at = _apart(F.col("t_to"), F.col("l_to"))
    right_before = _apart(F.col("t_to") - F.col("t_at"), F.col("l_to") - F.col("l"))
    return placed.join(sizes, ["date", "measurement"]).groupBy("date", "measurement").agg(
        F.max(F.greatest(at, right_before)).cast("double").alias("apart"))


def text_distances(training: DataFrame, live: DataFrame, sizes: DataFrame) -> DataFrame:
    """Half the summed differences of all texts' shares, for each date and text measurement."""
    known = training.where(F.col("text").isNotNull()).select("measurement", "text", F.col("rows").alias("t"))
    seen = live.where(F.col("text").isNotNull()).join(known, ["measurement", "text"], "left").join(
        sizes, ["date", "measurement"]).withColumn("t", F.coalesce("t", F.lit(0)))
    summed = seen.groupBy("date", "measurement", "live_values", "training_values").agg(
        F.sum(_apart(F.col("t"), F.col("rows"))).alias("_shared"), F.sum("t").alias("_t"))
    # Training texts that the date lacks differ by their whole share.
    unseen = _apart(F.col("training_values") - F.col("_t"), F.lit(0))
    return summed.select(
        "date", "measurement", ((F.col("_shared").cast("double") + unseen.cast("double")) / 2).alias("apart"))


def drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """Compare the values of each date and measurement with those of training.

    Takes the :func:`value_counts` of training records, and of live records by ``date``.
    Both are read several times, so pass stored tables. ``distance`` runs from 0 for equal
    shares to 1, and is null if either side has no values.
    """
    sizes = totals(live, "live", "date").join(totals(training, "training"), "measurement", "left").fillna(
        0, ["training_values", "training_missing"])
    apart = number_distances(training, live, sizes).unionByName(text_distances(training, live, sizes))
    both = F.col("training_values").cast("double") * F.col("live_values")
    return sizes.join(apart, ["date", "measurement"], "left").select(
        "date", "measurement", "training_values", "training_missing", "live_values", "live_missing",
        F.when(both > 0, F.col("apart") / both).alias("distance"))
