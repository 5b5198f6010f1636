"""Training lines: parse the labelled CSV, build feature rows, check the classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connwatch.functions.text import (
    binary_label,
    csv_tokens,
    drop_one_trailing_cr,
    is_blank,
    non_empty_sql,
    strict_decimal_sql,
    strict_integer_sql,
    token_sql,
)
from connwatch.schemas import (
    BENIGN_LABEL,
    FEATURES,
    RATE_MEASUREMENTS,
    TEXT_MEASUREMENTS,
    TRAINING_COLUMNS,
)


def typed_token_sql(name: str, tok: str) -> str:
    """SQL giving the measurement ``name`` its type from the token ``tok``; null if it can't be read."""
    if name in TEXT_MEASUREMENTS or name == "label_name":
        # Text keeps the token as it is; an empty token means "no value".
        return non_empty_sql(tok)
    if name in RATE_MEASUREMENTS:
        return strict_decimal_sql(tok)
    return strict_integer_sql(tok, "int")


def line_id(rows: DataFrame) -> list[str]:
    """The ``line_id`` column if ``rows`` has it; lines of text files don't."""
    return [c for c in rows.columns if c == "line_id"]


def parse_training_lines(lines: DataFrame, benign: str = BENIGN_LABEL) -> DataFrame:
    """Parse headerless training CSV lines into 43 typed columns plus ``label``.

    ``lines`` needs ``line``; a ``line_id`` is carried along. Blank lines are skipped; every
    other line becomes one row, header and junk lines included, with null for
    each token that is missing or does not parse. ``label`` is 0 only for the
    exact benign label name. The 43 conversions are one SQL projection over
    the token array, which keeps planning cheap for such a wide row.
    """
    tokens = csv_tokens(drop_one_trailing_cr(F.col("line")))
    # A generator: Spark can't push later filters below it and split the line again for each.
    staged = lines.where(~is_blank(F.col("line"))).select(
        *line_id(lines), F.explode(F.array(tokens)).alias("_tokens"))
    typed = staged.selectExpr(
        *line_id(lines),
        *[f"{typed_token_sql(name, token_sql('_tokens', i + 1))} AS `{name}`"
          for i, name in enumerate(TRAINING_COLUMNS)],
    )
    return typed.withColumn("label", binary_label(F.col("label_name"), benign))


def features_array(columns: list[str] = FEATURES) -> Column:
    """The feature columns as one ``array<double>`` in model order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def training_features(parsed: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Rows usable for training: all features present, as ``features`` and ``label``."""
    complete = parsed.dropna(subset=features)
    return complete.select(*line_id(parsed), features_array(features).alias("features"), "label")


def training_rows(parsed: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Usable training rows with the feature columns kept separate (for fitting)."""
    return parsed.dropna(subset=features).select(*line_id(parsed), *features, "label")


def class_counts(parsed: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row: parsed, usable, normal and attack row counts, from one pass.

    A model may only be fitted when both class counts are positive.
    """
    usable = F.lit(True)
    for c in features:
        usable = usable & F.col(c).isNotNull()
    return parsed.agg(
        F.count(F.lit(1)).alias("parsed_rows"),
        F.count_if(usable).alias("usable_rows"),
        F.count_if(usable & (F.col("label") == 0)).alias("normal_rows"),
        F.count_if(usable & (F.col("label") == 1)).alias("attack_rows"),
    )
