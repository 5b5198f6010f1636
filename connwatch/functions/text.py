"""Text handling for connection-record lines.

White space means spaces, tabs, carriage returns and line feeds. A byte-order
mark is not white space, so a line that starts with one keeps it in its first
token, and that token then fails the number checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from connwatch.schemas import BENIGN_LABEL

WHITE_SPACE_CHARS = " \t\r\n"

# One CSV token, preceded by its comma: a double-quoted run (which may hold
# commas) with any text after it up to the next comma, or plain text.
CSV_TOKEN_PATTERN = ',("[^"]*"[^,]*|[^,]*)'

# A token that is exactly one double-quoted run.
ENCLOSED_PATTERN = '^"([^"]*)"\\z'


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def is_blank(col: Column) -> Column:
    """True when the text is empty or only white space (null stays null)."""
    return F.length(trim_space(col)) == 0


def drop_one_trailing_cr(col: Column) -> Column:
    """Remove a single carriage return at the very end, as left by CRLF files."""
    return F.regexp_replace(col, "\\r\\z", "")


def plain_tokens(line: Column) -> Column:
    """Split at every comma with no quote handling; empty tokens are kept."""
    return F.split(line, ",", -1)


def csv_tokens(line: Column) -> Column:
    """Split one headerless CSV record into tokens.

    Commas inside double quotes do not split, and a token that is exactly one
    double-quoted run loses its quotes. Other quote characters are literal.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_TOKEN_PATTERN), 1)
    quoted = F.transform(raw, lambda t: F.regexp_replace(t, ENCLOSED_PATTERN, "$1"))
    # Most lines hold no quote at all; they only need a plain split.
    return F.when(line.contains('"'), quoted).otherwise(plain_tokens(line))


def token(tokens: Column, position: int) -> Column:
    """The 1-based ``position``-th token, or null past the end."""
    return F.get(tokens, position - 1)


# SQL text of the white-space characters, spelt without backslash escapes so
# the session's string-literal settings cannot change it.
_WHITE_SPACE_SQL = "concat(' ', chr(9), chr(13), chr(10))"
_INTEGER_SQL = "'^[+-]?[0-9]+$'"
_DECIMAL_SQL = "'^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$'"


def trim_space_sql(expr: str) -> str:
    """SQL for ``expr`` without leading and trailing white space."""
    return f"btrim({expr}, {_WHITE_SPACE_SQL})"


def token_sql(tokens: str, position: int) -> str:
    """SQL for the 1-based ``position``-th element of array ``tokens`` (null past the end)."""
    return f"get({tokens}, {position - 1})"


def strict_integer_sql(expr: str, dtype: str = "int") -> str:
    """SQL parsing ``expr`` as an optionally signed run of ASCII digits, after trimming.

    Anything else, and any value that does not fit ``dtype``, gives null. The
    pattern is checked on the trimmed text; a trailing line terminator other
    than CR or LF would pass the end anchor but then fails the cast.
    """
    t = trim_space_sql(expr)
    return f"CASE WHEN {t} RLIKE {_INTEGER_SQL} THEN try_cast({t} AS {dtype.upper()}) END"


def strict_decimal_sql(expr: str) -> str:
    """SQL parsing ``expr`` as a plain decimal number (sign, digits, fraction, exponent).

    ``NaN``, ``Infinity``, hexadecimal and localised digits give null.
    """
    t = trim_space_sql(expr)
    return f"CASE WHEN {t} RLIKE {_DECIMAL_SQL} THEN try_cast({t} AS DOUBLE) END"


def non_empty_sql(expr: str) -> str:
    """SQL for ``expr`` with an empty string turned into null."""
    return f"CASE WHEN {expr} <> '' THEN {expr} END"


def binary_label(label_name: Column, benign: str = BENIGN_LABEL) -> Column:
    """0 when the label name equals ``benign`` exactly, otherwise 1 (null included)."""
    return F.when(label_name == F.lit(benign), F.lit(0)).otherwise(F.lit(1)).cast("int")
