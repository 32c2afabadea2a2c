"""Column expressions shared by the transfer operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str, alias: str | None = None) -> Column:
    """A column by name, quoted so names with dots or spaces stay intact."""
    return F.col(f"{alias}.`{name}`" if alias else f"`{name}`")


def key_complete(key: Sequence[str]) -> Column:
    """True when no key column is null."""
    cond = F.lit(True)
    for k in key:
        cond = cond & col(k).isNotNull()
    return cond


def null_key_names(key: Sequence[str]) -> Column:
    """The names of the null key columns, in key order."""
    return F.array_compact(F.array(*[F.when(col(k).isNull(), F.lit(k)) for k in key]))


def differing_columns(columns: Sequence[str], left: str, right: str) -> Column:
    """Sorted names of the columns whose values differ between two aliased
    sides; null equals null and differs from any value."""
    names = sorted(columns)
    return F.array_compact(
        F.array(*[F.when(~col(c, left).eqNullSafe(col(c, right)), F.lit(c)) for c in names])
    )


def rows_equal(columns: Sequence[str], left: str, right: str) -> Column:
    """True when every column is equal between the two sides, null equal to null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & col(c, left).eqNullSafe(col(c, right))
    return cond


def predicate(text: str) -> Column:
    """A Spark SQL predicate where null counts as false."""
    return F.coalesce(F.expr(text).cast("boolean"), F.lit(False))
