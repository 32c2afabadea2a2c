"""Cutting a large table into date slices and checking that slices partition it."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from tableferry.functions.columns import col, predicate

# Relative error of the quantile sketch used to place slice bounds.
QUANTILE_ACCURACY = 10_000


def plan_slices(df: DataFrame, column: str, n: int) -> DataFrame:
    """Plan ``n`` half-open ranges of about equal size over a timestamp column.

    Bounds come from a distributed quantile sketch (one aggregation pass,
    merged map-side), then one more pass counts the rows each slice gets
    for the chosen bounds.  Output: ``slice`` 0 for null values (both bounds
    null) and 1..n with ``lower <= value < upper``; slice 1 has no lower
    bound, slice n no upper bound, and each lower equals the previous upper.
    """
    if n < 1:
        raise ValueError("need at least one slice")
    micros = F.unix_micros(col(column))
    fractions = [i / n for i in range(1, n)]
    cuts = (
        df.agg(F.percentile_approx(micros, fractions, QUANTILE_ACCURACY).alias("q")).first()["q"]
        if fractions
        else []
    )
    cuts = sorted(set(int(c) for c in (cuts or []) if c is not None))
    bounds = [None] + cuts + [None]
    # slice number of each row: 1 + the number of cuts at or below it
    slice_no = F.lit(1)
    for c in cuts:
        slice_no = slice_no + F.when(micros >= F.lit(c), 1).otherwise(0)
    slice_no = F.when(col(column).isNull(), F.lit(0)).otherwise(slice_no)
    counts = {
        r["slice"]: r["rows"]
        for r in df.select(slice_no.alias("slice")).groupBy("slice").agg(F.count(F.lit(1)).alias("rows")).collect()
    }
    spark = df.sparkSession
    schema = StructType(
        [
            StructField("slice", IntegerType(), False),
            StructField("lower_us", LongType(), True),
            StructField("upper_us", LongType(), True),
            StructField("rows", LongType(), False),
        ]
    )
    slots = len(bounds) - 1
    rows = [(0, None, None, int(counts.get(0, 0)))]
    rows += [(i, bounds[i - 1], bounds[i], int(counts.get(i, 0))) for i in range(1, slots + 1)]
    plan = spark.createDataFrame(rows, schema)
    return plan.select(
        "slice",
        F.timestamp_micros("lower_us").cast(TimestampType()).alias("lower"),
        F.timestamp_micros("upper_us").cast(TimestampType()).alias("upper"),
        "rows",
    )


def slice_predicates(column: str, bounds: Sequence[str | None]) -> list[str]:
    """Half-open range predicates ``lower <= column < upper`` for consecutive
    bounds given as timestamp literals; ``None`` at an end leaves it open."""
    out = []
    for lower, upper in zip(bounds[:-1], bounds[1:]):
        parts = []
        if lower is not None:
            parts.append(f"`{column}` >= TIMESTAMP '{lower}'")
        if upper is not None:
            parts.append(f"`{column}` < TIMESTAMP '{upper}'")
        out.append(" AND ".join(parts) if parts else "true")
    return out


def planned_predicates(plan: DataFrame, column: str, prefix: str = "slice") -> dict[str, str]:
    """Predicates for the slices of :func:`plan_slices`, named
    ``<prefix>_<n>``; slice 0 takes null values.  Bounds are written as UTC
    instants with microseconds, so the predicates reproduce the plan's
    counts whatever the session time zone."""
    utc_text = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    rows = plan.select(
        "slice",
        F.date_format(F.to_utc_timestamp("lower", F.current_timezone()), utc_text).alias("lo"),
        F.date_format(F.to_utc_timestamp("upper", F.current_timezone()), utc_text).alias("hi"),
    ).collect()
    out = {}
    for r in sorted(rows, key=lambda r: r.slice):
        if r.slice == 0:
            out[f"{prefix}_0"] = f"`{column}` IS NULL"
            continue
        parts = [f"`{column}` IS NOT NULL"]
        if r.lo is not None:
            parts.append(f"`{column}` >= TIMESTAMP '{r.lo}Z'")
        if r.hi is not None:
            parts.append(f"`{column}` < TIMESTAMP '{r.hi}Z'")
        out[f"{prefix}_{r.slice}"] = " AND ".join(parts)
    return out


def count_matches(predicates: Sequence[str]):
    """How many of the predicates hold for a row, null counting as false."""
    total = F.lit(0)
    for p in predicates:
        total = total + predicate(p).cast("int")
    return total


def slice_coverage(df: DataFrame, predicates: Mapping[str, str] | Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows that no slice or several slices take, with ``matches``, the number
    of slice predicates true for the row.  One pass, no shuffle."""
    preds = list(predicates.values()) if isinstance(predicates, Mapping) else list(predicates)
    m = count_matches(preds).cast("int")
    return df.select(*[col(c) for c in keep], m.alias("matches")).where(F.col("matches") != 1)


def label_slices(df: DataFrame, predicates: Mapping[str, str], name: str = "slice") -> DataFrame:
    """Each row with the name of the first slice whose predicate holds."""
    label = None
    for slice_name, p in predicates.items():
        label = (F.when if label is None else label.when)(predicate(p), F.lit(slice_name))
    return df.withColumn(name, label)
