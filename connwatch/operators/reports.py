"""Reports over scored traffic: accuracy, counters, status, incidents, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connwatch.operators.model import correctness
from connwatch.schemas import PREDICTION_COLUMNS

ATTACK = 1.0
INCIDENT_ROWS = 10
# Seconds without an attack that end an incident.
INCIDENT_GAP = 600

# Status values of the live report.
STATUS_NO_DATA = "no_data"
STATUS_SECURE = "secure"
STATUS_ATTACK = "attack_detected"


def attacks(scored: DataFrame) -> DataFrame:
    """Rows predicted as attacks. Nothing is blocked; this only selects them."""
    return scored.where(F.col("prediction") == F.lit(ATTACK))


def accuracy(scored: DataFrame, label: str = "label") -> DataFrame:
    """One row ``live_accuracy``: share of rows whose label equals the prediction.

    A null or out-of-range label counts as wrong and stays in the denominator;
    no rows gives null. Works on a stream as a global aggregate.
    """
    return scored.agg(F.avg(correctness(label)).alias("live_accuracy"))


def accuracy_counts(scored: DataFrame, label: str = "label") -> DataFrame:
    """Rows scored, rows correct, and their ratio (null for no rows)."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.coalesce(F.sum(correctness(label)), F.lit(0)).cast("bigint").alias("correct_rows"),
    )
    return counts.withColumn(
        "accuracy",
        F.when(F.col("scored_rows") > 0, F.col("correct_rows") / F.col("scored_rows")))


def detection_by_name(scored: DataFrame, trained_names: DataFrame) -> DataFrame:
    """For each ``label_name``: its records, those predicted as attacks, and whether training had it.

    For benign names the detected rows are false alarms. Names are compared
    exactly; a null in ``trained_names`` matches none.
    """
    found = scored.groupBy("label_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("prediction") == F.lit(ATTACK)).alias("detected"),
    )
    known = trained_names.select("label_name").distinct().withColumn("in_training", F.lit(True))
    return found.join(known, "label_name", "left").select(
        "label_name", "records", "detected",
        (F.col("detected") / F.col("records")).alias("detected_share"),
        F.coalesce("in_training", F.lit(False)).alias("in_training"),
    )


def detection_counts(scored: DataFrame) -> DataFrame:
    """One row: rows scored, true attacks, attacks detected and false alarms."""
    alarm = F.col("prediction") == F.lit(ATTACK)
    return scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(F.col("label") == 1).alias("attack_rows"),
        F.count_if((F.col("label") == 1) & alarm).alias("detected_attacks"),
        F.count_if((F.col("label") == 0) & alarm).alias("false_alarms"),
    )


def hourly_counts(scored: DataFrame) -> DataFrame:
    """Traffic, labelled and predicted attacks and right verdicts by UTC hour of ``timestamp``.

    Works on a stream, where it keeps one small state row per hour; without a
    watermark, so a message counts in its hour however late it comes.
    """
    return scored.groupBy(F.window("timestamp", "1 hour").alias("_hour")).agg(
        F.count(F.lit(1)).alias("traffic_scanned"),
        F.count_if(F.col("label") == 1).alias("labelled_attacks"),
        F.count_if(F.col("prediction") == F.lit(ATTACK)).alias("blocked_threats"),
        F.sum(correctness()).cast("bigint").alias("correct_rows"),
    ).select(F.col("_hour.start").alias("hour"), "traffic_scanned", "labelled_attacks",
             "blocked_threats", "correct_rows")


def attack_waves(found: DataFrame, gap_seconds: int = INCIDENT_GAP) -> DataFrame:
    """Group attacks into incidents: one row for each wave of one protocol and service.

    An attack belongs to a wave if it comes less than ``gap_seconds`` after the one
    before it, by ``timestamp``. Attacks within one stretch of that length always
    belong together, so they are first summed up by stretch, where they are read;
    only these sums are put in order, and a busy service costs no more than a quiet one.
    """
    gap, names = gap_seconds * 1_000_000, ["protocol_type", "service"]
    time = F.unix_micros("timestamp")
    stretches = found.groupBy(*names, (time - F.pmod(time, F.lit(gap))).alias("_stretch")).agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"),
        F.count(F.lit(1)).alias("attacks"),
        F.sum("src_bytes").alias("src_bytes"), F.sum("dst_bytes").alias("dst_bytes"))
    order = Window.partitionBy(*names).orderBy("_stretch")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order))
    waves = stretches.withColumn("_new", F.when(pause < gap, 0).otherwise(1)).withColumn(
        "_wave", F.sum("_new").over(order))
    return waves.groupBy(*names, "_wave").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        *(F.sum(c).alias(c) for c in ("attacks", "src_bytes", "dst_bytes"))).drop("_wave")


def status_of(scanned, blocked):
    """Status text from the row and attack counts."""
    return (F.when(scanned == 0, F.lit(STATUS_NO_DATA))
            .when(blocked == 0, F.lit(STATUS_SECURE))
            .otherwise(F.lit(STATUS_ATTACK)))


def traffic_counters(scored: DataFrame) -> DataFrame:
    """Traffic scanned and blocked threats, in one aggregate (works on streams)."""
    return scored.agg(
        F.count(F.lit(1)).alias("traffic_scanned"),
        F.count_if(F.col("prediction") == F.lit(ATTACK)).alias("blocked_threats"),
    )


def with_status(counters: DataFrame) -> DataFrame:
    return counters.withColumn(
        "status", status_of(F.col("traffic_scanned"), F.col("blocked_threats")))


def dashboard(scored: DataFrame) -> DataFrame:
    """One row: traffic scanned, blocked threats and the system status."""
    return with_status(traffic_counters(scored))


def distinct_records(table: DataFrame) -> DataFrame:
    """Rows with repeats removed, all columns compared (nulls equal, arrays by value)."""
    return table.distinct()


def union_batches(*tables: DataFrame) -> DataFrame:
    """Bag union aligned by column name; a column missing from a table is null there."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def dedup_counts(table: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows before and after removing rows equal in every column (nulls equal, arrays by value).

    One grouping by all columns, combined map-side; heavy duplicates collapse
    before the shuffle, so a hot row costs no more than a rare one.
    """
    cols = columns or table.columns
    groups = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("concat_rows"),
        F.count(F.lit(1)).alias("final_rows"),
    )


# Order of the incident log: processing time first, then the row's own fields,
# so rows that tie on time are ordered the same way on every run.
INCIDENT_ORDER = ["timestamp", "duration", "protocol_type", "src_bytes", "dst_bytes", "label",
                  "probability"]


def incidents(scored: DataFrame, order_by: list[str] = INCIDENT_ORDER,
              n: int = INCIDENT_ROWS) -> DataFrame:
    """The latest ``n`` predicted attacks by ``order_by`` (newest last), as report columns.

    Rows equal in every ``order_by`` column give equal report rows, so the
    result is the same on every run. Plans as a bounded per-partition top-k
    (TakeOrderedAndProject); only ``n`` rows per partition leave the executors.
    """
    latest = attacks(scored).orderBy(*[F.col(c).desc_nulls_last() for c in order_by]).limit(n)
    return latest.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).select(
        F.col("protocol_type").alias("Protocol"),
        F.col("src_bytes").alias("Source Bytes"),
        F.col("dst_bytes").alias("Dest Bytes"),
        F.col("prediction").alias("Status (1=Blocked)"),
    )


def compare_rows(left: DataFrame, right: DataFrame, columns: list[str] = PREDICTION_COLUMNS) -> DataFrame:
    """Compare two tables as bags of rows: rows of each, and rows without a match on the other side.

    Rows match when equal in every column (nulls equal, arrays by value), one
    to one, so a row stored twice on one side and once on the other leaves one
    unmatched. Both sides are tagged, unioned and grouped by all columns once:
    a single shuffle, combined map-side, and no join.
    """
    left = left.select(*columns, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
    right = right.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    per_row = left.unionByName(right).groupBy(*columns).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))

    def total(rows, name: str):
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias(name)

    over = F.col("_l") - F.col("_r")
    return per_row.agg(
        total(F.col("_l"), "left_rows"), total(F.col("_r"), "right_rows"),
        total(F.greatest(over, F.lit(0)), "missing_rows"), total(F.greatest(-over, F.lit(0)), "extra_rows"))


def reconcile(predictions: DataFrame, quarantine: DataFrame,
              columns: list[str] = PREDICTION_COLUMNS) -> DataFrame:
    """Compare the predicted attacks with the quarantine table; see :func:`compare_rows`."""
    return compare_rows(attacks(predictions), quarantine, columns).withColumnsRenamed(
        {"left_rows": "prediction_attack_rows", "right_rows": "quarantine_rows"})
