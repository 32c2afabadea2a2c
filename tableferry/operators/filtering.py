"""Narrowing a source table before it is staged: views, filters, columns, previews."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from tableferry.functions.columns import col
from tableferry.spec import resolve_filter


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register the whole table under ``name`` for later filters and return it.

    The view is unfiltered on purpose: a later entry's filter may select
    from it as a subquery (``filesystem IN (SELECT store_key FROM stores)``).
    Reading back through the view keeps its name as a column qualifier, so
    filters may write ``name.column`` as well.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def filter_rows(df: DataFrame, predicate: str | None) -> DataFrame:
    """Keep the rows where a Spark SQL predicate is true; null drops the row.

    A missing or blank predicate keeps every row.  The text must be one
    predicate: a trailing ``LIMIT`` or ``ORDER BY`` is a parse error, and a
    predicate that names an unknown column or view fails here, before any
    data is read.  It may contain subqueries over registered views, which
    Catalyst turns into semi or anti joins.
    """
    text = resolve_filter(predicate)
    if text is None:
        return df
    return df.where(text)


def select_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Keep only the named columns, in the given order; the scan then reads
    only those columns."""
    if not columns:
        return df
    return df.select([col(c) for c in columns])


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; in key order when ``order_by`` is given.

    With an order this plans as a top-k (each partition keeps its best ``n``,
    then one merge), never a full sort of the table.
    """
    if order_by:
        df = df.orderBy(*[col(c).asc() for c in order_by])
    return df.limit(n)
