"""Topic message payloads: JSON encoding for the replay, typed decoding for the scorer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.schemas import DECODED_SCHEMA, TEXT_MEASUREMENTS

# Variant type names of JSON integers.
_JSON_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def payload_text(value: Column) -> Column:
    """Message bytes read as UTF-8 text."""
    return value.cast("string")


def encode_record_json(record_columns: list[str], integer_columns: list[str]) -> Column:
    """UTF-8 bytes of one JSON object holding ``record_columns``.

    Columns in ``integer_columns`` are written as JSON numbers (a null one is left
    out); all others as JSON strings.
    """
    fields = []
    for name in record_columns:
        c = F.col(name)
        fields.append((c.cast("bigint") if name in integer_columns else c.cast("string")).alias(name))
    return F.encode(F.to_json(F.struct(*fields)), "UTF-8")


# Key of the object that closes a parsed payload; see ``decode_traffic_fields``.
_SEAL = "_seal"


def _wire_schema(schema: T.StructType) -> T.StructType:
    """The decode schema, with text measurements read as variants so their JSON type is known, and the seal."""
    return T.StructType([
        *(T.StructField(f.name, T.VariantType() if f.name in TEXT_MEASUREMENTS else f.dataType, True)
          for f in schema.fields),
        T.StructField(_SEAL, T.LongType(), True),
    ])


def _json_text(v: Column) -> Column:
    """A JSON string unchanged, or a JSON number as its text; null for anything else."""
    kind = F.schema_of_variant(v)
    scalar = ((kind == "STRING") | kind.isin(*_JSON_INTEGER_TYPES) | (kind == "DOUBLE")
              | kind.startswith("DECIMAL"))
    return F.when(scalar, F.try_variant_get(v, "$", "string"))


def decode_traffic_fields(json_text: Column, schema: T.StructType = DECODED_SCHEMA) -> Column:
    """Parse a traffic payload into a struct of the fields of ``schema``, as read off the wire.

    The text must be one JSON object; anything else (invalid, truncated, an
    array, a bare value, several objects, text after the object) yields all-null
    fields: the text is parsed as the first of two items of an array, and the second
    holds the text's own hash as a seal, so that no text can end the array early and
    go unnoticed. Names match exactly and unknown keys are ignored. The integer fields take JSON integers within the
    32-bit range only: quoted numbers, fractions, exponents and larger values
    become null. Text measurements such as ``protocol_type`` are still variants here;
    pass them through :func:`json_scalar_text` to get their text. Any other field that
    ``schema`` has as a string takes the text of any JSON value.

    Expand the struct with a generator (``inline(array(...))``) rather than
    field by field: Spark rewrites each field access of a ``from_json`` into a
    parse of its own, which would parse every payload once per field.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    seal = F.xxhash64(json_text)
    sealed = F.concat(F.lit("["), json_text, F.lit(f',{{"{_SEAL}":'), seal.cast("string"), F.lit("}]"))
    parsed = F.from_json(sealed, T.ArrayType(_wire_schema(schema)), strict)
    whole = F.filter(F.array(parsed), lambda found: (F.size(found) == 2) & (found[1][_SEAL] == seal))
    fields = F.transform(whole, lambda found: F.when(
        found[0].isNotNull(), F.struct(*(found[0][f.name].alias(f.name) for f in schema.fields))))
    return F.get(fields, 0)


def json_scalar_text(v: Column) -> Column:
    """A JSON string unchanged, or a JSON number as its text; null for any other JSON value."""
    return _json_text(v)


__all__ = ["decode_traffic_fields", "encode_record_json", "json_scalar_text", "payload_text"]
