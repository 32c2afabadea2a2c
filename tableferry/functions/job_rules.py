"""The job-spec rules of :mod:`tableferry.spec` as Spark column expressions.

They resolve a table of submitted job specs on the executors, one table
entry per row, with the same results as the Python rules used for a single
job (the tests check both agree).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.spec import (
    CONSISTENCY_LEVELS,
    DEFAULT_BATCH_BYTES,
    DEFAULT_BATCH_ROWS,
    DEFAULT_CONCURRENT_WRITES,
    DEFAULT_CONSISTENCY,
)

_DIGITS = "^[0-9]+\\z"
_BLANK = "^[ \\t\\n\\x0B\\f\\r]*$"


def file_format(value: Column) -> Column:
    low = F.lower(value)
    return (
        F.when(value.isNull(), F.lit("parquet"))
        .when(low.isin("csv", "parquet"), low)
        .otherwise(F.lit(None).cast("string"))
    )


def consistency(value: Column) -> Column:
    return F.when(value.isNull() | (value == ""), F.lit(DEFAULT_CONSISTENCY)).otherwise(F.upper(value))


def consistency_known(resolved: Column) -> Column:
    return resolved.isin(*CONSISTENCY_LEVELS)


def count_setting(value: Column, default: int, type_name: str) -> Column:
    """Digits only and positive, else null; absent or empty means default."""
    number = value.try_cast(type_name)
    ok = value.rlike(_DIGITS) & number.isNotNull() & (number > 0)
    return (
        F.when(value.isNull() | (value == ""), F.lit(default).cast(type_name))
        .when(ok, number)
        .otherwise(F.lit(None).cast(type_name))
    )


def batch_rows(value: Column) -> Column:
    return count_setting(value, DEFAULT_BATCH_ROWS, "int")


def batch_bytes(value: Column) -> Column:
    return count_setting(value, DEFAULT_BATCH_BYTES, "bigint")


def concurrent_writes(value: Column) -> Column:
    return count_setting(value, DEFAULT_CONCURRENT_WRITES, "int")


def filter_text(value: Column) -> Column:
    return F.when(value.isNull() | value.rlike(_BLANK), F.lit(None).cast("string")).otherwise(value)
