"""Capture lines: width-check, name and type them the way a replay sends them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.functions.messages import encode_record_json
from connwatch.functions.text import (
    binary_label,
    plain_tokens,
    strict_integer_sql,
    token,
    token_sql,
    trim_space,
)
from connwatch.schemas import BENIGN_LABEL, FEATURES, MEASUREMENTS, TRAFFIC_TOPIC

# Tokens a capture line needs: the 41 measurements and the label name.
MIN_TOKENS = 42

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def capture_records(
    lines: DataFrame,
    min_tokens: int = MIN_TOKENS,
    benign: str = BENIGN_LABEL,
    keep: list[str] | None = None,
    with_name: bool = False,
) -> DataFrame:
    """Turn capture lines into 42-field records.

    The line is trimmed of white space and split at every comma (no quoting).
    Lines with fewer than ``min_tokens`` tokens are dropped; later tokens are
    ignored. The three features become 64-bit integers (null when not a plain
    signed integer), the label name becomes the binary ``label``, and the
    other 38 measurements keep their token text. ``keep`` names input columns
    to carry along (``line_id`` by default, when present); ``with_name`` adds
    the label name itself, unchanged, as ``label_name``.
    """
    if keep is None:
        keep = [c for c in ("line_id",) if c in lines.columns]
    tokens = plain_tokens(trim_space(F.col("line")))
    fields = []
    for i, name in enumerate(MEASUREMENTS):
        tok = token_sql("_tokens", i + 1)
        fields.append(f"{strict_integer_sql(tok, 'bigint') if name in FEATURES else tok} AS `{name}`")
    if with_name:
        fields.append(f"{token_sql('_tokens', MIN_TOKENS)} AS label_name")
    label = binary_label(token(F.col("_tokens"), MIN_TOKENS), benign).alias("label")
    # A generator: Spark can't push later filters below it and split the line again for each.
    return (
        lines.select(*keep, F.explode(F.array(tokens)).alias("_tokens"))
        .where(F.size("_tokens") >= min_tokens)
        .select(*keep, "_tokens", label)
        .selectExpr(*[f"`{k}`" for k in keep], *fields, "label")
    )


def fits_int32(col_name: str):
    c = F.col(col_name)
    return (c >= F.lit(INT32_MIN)) & (c <= F.lit(INT32_MAX))


def wire_safe(records: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Records whose features are all present and within the scorer's 32-bit range."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull() & fits_int32(c)
    return records.where(cond)


def line_quality(lines: DataFrame, min_tokens: int = MIN_TOKENS,
                 features: list[str] = FEATURES) -> DataFrame:
    """One row of counts over capture lines, from a single pass.

    ``lines`` and ``short_lines`` count lines before and after the width check;
    ``null_feature_rows`` counts kept records with a feature that is not an
    integer; ``wide_feature_rows`` counts kept records whose features are all
    integers but at least one falls outside the 32-bit range the scorer reads.
    """
    tokens = plain_tokens(trim_space(F.col("line")))
    flagged = lines.select(tokens.alias("_tokens")).selectExpr(
        f"size(_tokens) >= {int(min_tokens)} AS kept",
        *[f"{strict_integer_sql(token_sql('_tokens', MEASUREMENTS.index(c) + 1), 'bigint')} AS `{c}`"
          for c in features],
    )
    any_null = F.lit(False)
    any_wide = F.lit(False)
    for c in features:
        any_null = any_null | F.col(c).isNull()
        any_wide = any_wide | ~fits_int32(c)
    kept = F.col("kept")
    return flagged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(~kept).alias("short_lines"),
        F.count_if(kept & any_null).alias("null_feature_rows"),
        F.count_if(kept & ~any_null & any_wide).alias("wide_feature_rows"),
    )


def to_messages(records: DataFrame, topic: str = TRAFFIC_TOPIC, keep: list[str] | None = None) -> DataFrame:
    """One keyless message per record: ``topic``, null ``key`` and a JSON ``value``.

    The value holds the 41 measurements and ``label``; the features and label
    are JSON integers, the rest JSON strings. This is the shape a Kafka sink
    takes.
    """
    if keep is None:
        keep = [c for c in ("line_id",) if c in records.columns]
    value = encode_record_json(MEASUREMENTS + ["label"], FEATURES + ["label"])
    return records.select(
        *keep,
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
    )
