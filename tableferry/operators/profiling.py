"""Profiles of staged data that decide what and how to load."""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import col, key_complete

# The distinct-count sketch has two to this power of registers: a standard error
# of about 0.6%, so an estimate strays past 2% only beyond three of them.
SKETCH_BITS = 15


def runs_summary(staged: DataFrame, key: Sequence[str], run_col: str = "run_id", complete_col: str = "run_complete") -> DataFrame:
    """One row per run: completeness, rows, distinct complete keys and rows
    with a null key column.

    ``keys`` is an exact distinct count, planned as an aggregation on
    (run, key) with partial aggregation first, then a count per run, so a
    run holding most rows still spreads over many tasks.
    """
    complete = key_complete(key)
    return (
        staged.groupBy(col(run_col))
        .agg(
            F.bool_and(col(complete_col)).alias(complete_col),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(*[col(k) for k in key]).alias("keys"),
            F.count_if(~complete).alias("null_key_rows"),
        )
        .select(col(run_col), col(complete_col), "rows", "keys", "null_key_rows")
    )


def duplicate_keys(df: DataFrame, key: Sequence[str], run_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Keys held by more than one row: ``copies``, distinct ``runs`` and
    distinct ``versions`` (combinations of ``value_cols``, null equal to
    null).  Versions are counted by partial aggregations on (key, version)
    before the shuffle, so a key copied millions of times is reduced map-side;
    runs are few, so each key gathers its own."""
    version = F.struct(*[col(c) for c in value_cols])
    return (
        df.groupBy(*[col(k) for k in key])
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.size(F.collect_set(col(run_col))).cast("bigint").alias("runs"),
            F.count_distinct(version).alias("versions"),
        )
        .where(F.col("copies") > 1)
    )


def estimate_distinct_keys(inputs: Mapping[str, DataFrame], key: Sequence[str], sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Approximate distinct keys of each input, in one aggregation.

    The inputs are tagged with their name and unioned; HyperLogLog
    sketches are built per partition and per name, then merged, so only
    sketches cross the shuffle, never rows.  Keys are hashed whole, as
    stored.  One grouped aggregation keeps the fixed cost of the large
    sketch buffers to one plan instead of one per input.
    """
    tagged = []
    for name, df in inputs.items():
        keys = df.select(F.lit(name).alias("source"), F.xxhash64(*[col(k) for k in key]).alias("_key"))
        # one null key per input, which the sketch ignores, so an empty input still reports 0
        present = df.sparkSession.range(1).select(F.lit(name).alias("source"), F.lit(None).cast("bigint").alias("_key"))
        tagged += [keys, present]
    return (
        reduce(lambda a, b: a.unionByName(b), tagged)
        .groupBy("source")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("_key", F.lit(sketch_bits))).cast("double").alias("estimate"))
    )
