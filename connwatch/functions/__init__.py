"""Column expressions shared by the batch and streaming jobs.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it
runs inside the JVM (mostly within whole-stage code generation) and works the
same on batch and streaming DataFrames.
"""

from connwatch.functions.text import (
    binary_label,
    csv_tokens,
    drop_one_trailing_cr,
    is_blank,
    plain_tokens,
    strict_decimal_sql,
    strict_integer_sql,
    token,
    token_sql,
    trim_space,
    trim_space_sql,
)
from connwatch.functions.messages import (
    decode_traffic_fields,
    encode_record_json,
    json_scalar_text,
    payload_text,
)

__all__ = [
    "binary_label",
    "csv_tokens",
    "decode_traffic_fields",
    "drop_one_trailing_cr",
    "encode_record_json",
    "is_blank",
    "json_scalar_text",
    "payload_text",
    "plain_tokens",
    "strict_decimal_sql",
    "strict_integer_sql",
    "token",
    "token_sql",
    "trim_space",
    "trim_space_sql",
]
