"""Comparing two versions of a table by key, and whole tables row for row."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import col, differing_columns, rows_equal

MISSING = "missing"
EXTRA = "extra"
DIFFERENT = "different"


def diff_by_key(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    compare: Sequence[str],
    only_left: str = MISSING,
    only_right: str = EXTRA,
    both: str = DIFFERENT,
) -> DataFrame:
    """One row per key that is not identical on both sides.

    ``status`` is ``only_left`` / ``only_right`` for keys on one side and
    ``both`` for keys whose ``compare`` columns differ (null equals null);
    ``differing`` names those columns, sorted, and is empty otherwise.
    Both sides must hold one row per key.  Plans as one full outer join on
    the key; with unique keys no join partition is hot.
    """
    key = list(key)
    lt = left.select(*[col(c) for c in key + list(compare)]).withColumn("_l", F.lit(True))
    rt = right.select(*[col(c) for c in key + list(compare)]).withColumn("_r", F.lit(True))
    j = lt.alias("l").join(rt.alias("r"), on=key, how="full_outer")
    in_l = F.col("l._l").isNotNull()
    in_r = F.col("r._r").isNotNull()
    diff = differing_columns(compare, "l", "r")
    status = (
        F.when(in_l & ~in_r, F.lit(only_left))
        .when(in_r & ~in_l, F.lit(only_right))
        .when(F.size(diff) > 0, F.lit(both))
    )
    empty = F.array().cast("array<string>")
    return (
        j.select(*[col(k) for k in key], status.alias("status"), diff.alias("_diff"))
        .where(F.col("status").isNotNull())
        .select(
            *[col(k) for k in key],
            "status",
            F.when(F.col("status") == both, F.col("_diff")).otherwise(empty).alias("differing"),
        )
    )


def changed_rows(source: DataFrame, target: DataFrame, key: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Source rows whose key the target lacks or holds with other values.

    A left anti join on key plus ``compare`` with null-safe equality: a
    source row survives unless the target has an identical row.
    """
    cond = [source[f"`{k}`"] == target[f"`{k}`"] for k in key]
    cond += [source[f"`{c}`"].eqNullSafe(target[f"`{c}`"]) for c in compare]
    return source.join(target, on=cond, how="left_anti")


__all__ = ["diff_by_key", "changed_rows", "rows_equal", "MISSING", "EXTRA", "DIFFERENT"]
