"""A lossless CSV profile for staged tables.

Spark's CSV defaults lose data: newlines inside values split rows, padding is
trimmed, empty strings turn into nulls, timestamps are cut to milliseconds,
and binary, list, map and struct columns cannot be written at all.  Staged
CSV is therefore written and read with one fixed profile, and columns CSV
cannot carry are encoded as text on the way out and decoded on the way back:

* strings: quoted with doubled quotes, padding kept, null written as the
  marker ``\\N``; a string that itself starts with a backslash gets one more
  backslash in front, so the text ``\\N`` can never be mistaken for null;
* binary: base64;
* arrays, maps and structs: JSON, with microsecond timestamps inside; a
  map whose keys are not strings is written as a JSON list of key/value
  entries (JSON object keys are text);
* timestamps: ISO 8601 with six fraction digits and the zone offset.

Decoding needs the original schema, which is stored beside each staged run.
Every step is a built-in column expression, so it stays inside code
generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Options for both directions.
COMMON_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    **COMMON_OPTIONS,
    "emptyValue": '""',
    "lineSep": "\n",
}

READ_OPTIONS = {
    **COMMON_OPTIONS,
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

# Options for the JSON text of nested columns.
JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

# Reading: texts of any length, and an error rather than a null for a value
# that isn't valid.
JSON_READ_OPTIONS = {**JSON_OPTIONS, "maxStringLen": "2147483647", "mode": "FAILFAST"}

_NESTED = (ArrayType, MapType, StructType)


def _encoded_type(dt: DataType) -> DataType:
    if isinstance(dt, (BinaryType, *_NESTED)):
        return StringType()
    return dt


def encoded_schema(schema: StructType) -> StructType:
    """The schema of the CSV text for a table of ``schema``."""
    return StructType(
        [StructField(f.name, _encoded_type(f.dataType), True, f.metadata) for f in schema.fields]
    )


def _keyed_by_text(dt: DataType) -> bool:
    return isinstance(dt, MapType) and isinstance(dt.keyType, StringType)


def _nested_maps_have_text_keys(dt: DataType) -> bool:
    """Whether every map inside ``dt`` has string keys (JSON can carry it)."""
    if isinstance(dt, MapType):
        return _keyed_by_text(dt) and _nested_maps_have_text_keys(dt.valueType)
    if isinstance(dt, ArrayType):
        return _nested_maps_have_text_keys(dt.elementType)
    if isinstance(dt, StructType):
        return all(_nested_maps_have_text_keys(f.dataType) for f in dt.fields)
    return True


def _entries_type(dt: MapType) -> ArrayType:
    return ArrayType(StructType([StructField("key", dt.keyType, False), StructField("value", dt.valueType, True)]))


def check_schema(schema: StructType) -> None:
    """Refuse, before writing, columns the profile cannot bring back."""
    for f in schema.fields:
        dt = f.dataType
        inner = dt.valueType if isinstance(dt, MapType) else dt
        if not _nested_maps_have_text_keys(inner) or (isinstance(dt, MapType) and not _nested_maps_have_text_keys(dt.keyType)):
            raise ValueError(
                f"column {f.name!r} ({dt.simpleString()}) nests a map with non-string keys, "
                "which CSV staging cannot carry; stage it as Parquet"
            )


def _encode(col: Column, dt: DataType) -> Column:
    if isinstance(dt, StringType):
        return F.when(col.startswith("\\"), F.concat(F.lit("\\"), col)).otherwise(col)
    if isinstance(dt, BinaryType):
        return F.base64(col)
    if isinstance(dt, MapType) and not _keyed_by_text(dt):
        return F.to_json(F.map_entries(col), JSON_OPTIONS)
    if isinstance(dt, _NESTED):
        return F.to_json(col, JSON_OPTIONS)
    return col


def _decode(col: Column, dt: DataType) -> Column:
    if isinstance(dt, StringType):
        return F.when(col.startswith("\\"), F.substring(col, 2, 2147483647)).otherwise(col)
    if isinstance(dt, BinaryType):
        return F.unbase64(col)
    if isinstance(dt, MapType) and not _keyed_by_text(dt):
        return F.map_from_entries(F.from_json(col, _entries_type(dt), JSON_READ_OPTIONS))
    if isinstance(dt, _NESTED):
        return F.from_json(col, dt, JSON_READ_OPTIONS)
    return col


def encode(df: DataFrame) -> DataFrame:
    """Turn ``df`` into columns CSV can carry without loss."""
    check_schema(df.schema)
    return df.select(
        [_encode(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]
    )


def decode(df: DataFrame, schema: StructType) -> DataFrame:
    """Undo :func:`encode`, given the schema the table had before staging."""
    return df.select(
        [_decode(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields]
    )
