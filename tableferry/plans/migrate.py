"""Confirm, table by table, that a migration arrived."""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import col, rows_equal


def arrival_check(name: str, source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: ``table_name, source_rows, target_rows, mismatched``.

    Rows meet in one join on the primary key, which leaves a target bucketed by
    it in place.  ``mismatched`` counts source rows with no identical target row
    plus target rows with no identical source row (nulls equal; nested and
    binary values compared whole).
    """
    columns = source.columns
    same = [col(k, "s").eqNullSafe(col(k, "t")) for k in key]
    joined = source.withColumn("_here", F.lit(True)).alias("s").join(
        target.select(*[col(c) for c in columns]).withColumn("_here", F.lit(True)).alias("t"),
        reduce(lambda a, b: a & b, same),
        "full_outer",
    )
    here, there = F.col("s._here").isNotNull(), F.col("t._here").isNotNull()
    unequal = F.when(here & there, F.when(rows_equal(columns, "s", "t"), 0).otherwise(2)).otherwise(1)
    return joined.agg(
        F.count_if(here).alias("source_rows"),
        F.count_if(there).alias("target_rows"),
        F.coalesce(F.sum(unequal), F.lit(0)).cast("bigint").alias("mismatched"),
    ).select(F.lit(name).alias("table_name"), "source_rows", "target_rows", "mismatched")


def arrival_report(tables: Mapping[str, tuple[DataFrame, DataFrame, Sequence[str]]]) -> DataFrame:
    """:func:`arrival_check` for each table (source, target, key), as one DataFrame."""
    parts = [arrival_check(name, *parts) for name, parts in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
