"""Decoding JSON lines with declared schemas.

Decoding is one ``from_json`` pass per line. Keys are matched
case-sensitively, unknown keys are ignored, a mistyped value nulls only its
own field, and a line that is not a JSON object (truncated, an array, a bare
value, empty) is flagged through a corrupt-record field, so validity costs no
second parse. The same functions work on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BAD = "_unparsed"

# Accelerometer record keys and types.
MOTION_SCHEMA = T.StructType([
    T.StructField("Arrival_Time", T.LongType()),
    T.StructField("Creation_Time", T.LongType()),
    T.StructField("Device", T.StringType()),
    T.StructField("Index", T.LongType()),
    T.StructField("Model", T.StringType()),
    T.StructField("User", T.StringType()),
    T.StructField("gt", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

# Heart-rate record keys and types.
PULSE_SCHEMA = T.StructType([
    T.StructField("Arrival_Time", T.LongType()),
    T.StructField("Creation_Time", T.LongType()),
    T.StructField("Device", T.StringType()),
    T.StructField("Index", T.LongType()),
    T.StructField("Model", T.StringType()),
    T.StructField("User", T.StringType()),
    T.StructField("bpm", T.ShortType()),
])

# Wiki change fields used by the change log and rates.
CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("bot", T.BooleanType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("length", T.StructType([T.StructField("new", T.LongType())])),
])

QUOTE_SCHEMA = T.StructType([
    T.StructField("character", T.StringType()),
    T.StructField("quote", T.StringType()),
])


def decode_json(df: DataFrame, schema: T.StructType, source: str = "value",
                keep: Sequence[str] = (), valid_col: str | None = "parsed") -> DataFrame:
    """Parse ``source`` with ``schema`` and flatten the fields next to ``keep``.

    A missing or mistyped field is NULL; a number or object doesn't count as
    text. ``valid_col`` (if given) is true when the line is a JSON object,
    whatever its fields hold. Any other line gives NULL in every field.
    """
    # Text fields are read as variants first, which remember their JSON type.
    typed = [T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType) for f in schema.fields]
    text = F.col(source).cast("string")
    parsed = F.from_json(text, T.StructType([*typed, T.StructField(_BAD, T.StringType())]), {"columnNameOfCorruptRecord": _BAD})
    out = df.select(*keep, parsed.alias("_j"), text.alias("_text"))

    def field(f: T.StructField) -> Column:
        value = F.col(f"_j.`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            value = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        return value.alias(f.name)

    cols = [*keep, *map(field, schema.fields)]
    if valid_col:
        # A mistyped value fills the corrupt-record field as a syntax error does, so only then the line is parsed again.
        sound = F.when(F.col(f"_j.{_BAD}").isNull(), F.length(F.trim("_text")) > 0).otherwise(is_json_object("_text"))
        cols.append(F.coalesce(F.col("_j").isNotNull() & sound, F.lit(False)).alias(valid_col))
    return out.select(*cols)


def is_json_object(source: str) -> Column:
    """True when ``source`` parses as a JSON object (nested values allowed)."""
    probe = T.StructType([T.StructField(_BAD, T.StringType())])
    parsed = F.from_json(F.col(source), probe, {"columnNameOfCorruptRecord": _BAD})
    return F.col(source).isNotNull() & (F.length(F.trim(F.col(source))) > 0) & parsed[_BAD].isNull()


def all_present(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def all_missing(columns: Sequence[str]) -> Column:
    """True when every one of ``columns`` is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond


def strip_keys(source: str, drop: Sequence[str]) -> Column:
    """Re-serialise a JSON object without the top-level ``drop`` keys.

    The object is parsed into a map of variants, so nested values keep their
    structure exactly; NULL when ``source`` is not a JSON object.
    """
    as_map = F.expr(f"try_cast(try_parse_json(`{source}`) AS map<string, variant>)")
    return F.to_json(F.map_filter(as_map, lambda k, v: ~k.isin(*drop)))
