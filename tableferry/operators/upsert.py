"""Loading by primary key: refuse incomplete keys, pick one row per key, upsert.

A load into a database table such as Cassandra is an upsert: an incoming row
replaces the supplied columns of the row with its key (nulls included),
other target rows stay, and nothing is deleted.  These operators give the
same result for a file-backed target.

Skew: a single key may be staged many times (a re-run slice, a repeated
export).  Choosing one row per key is an aggregation with map-side partial
aggregation, so copies of a hot key are reduced inside each input partition
before the shuffle instead of all landing in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tableferry.functions.columns import col, key_complete, null_key_names

NULL_KEYS = "null_keys"


def split_null_keys(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into loadable rows and a quarantine of rows with a null key
    column.  The quarantine carries ``null_keys``, the names of its null key
    columns in key order."""
    ok = key_complete(key)
    loadable = df.where(ok)
    quarantine = df.where(~ok).withColumn(NULL_KEYS, null_key_names(key))
    return loadable, quarantine


def refuse_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Only the rows whose key columns are all present."""
    return df.where(key_complete(key))


def dedupe_latest(df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Among rows tied on ``order_by`` the greatest remaining values win, so
    the choice is repeatable.  Keys compare exactly, as stored.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    ranked = list(order_by) + [c for c in rest if c not in order_by]
    if not rest:
        return df.dropDuplicates(key)
    values = F.struct(*[col(c).alias(c) for c in ranked])
    unordered = [c for c in ranked if _holds_map(df.schema[c].dataType)]
    if unordered:
        # maps have no order of their own; their text decides last
        order = [col(c) for c in ranked if c not in unordered] + [F.to_json(F.struct(*[col(c) for c in unordered]))]
        best = F.max_by(values, F.struct(*order)).alias("_best")
    else:
        best = F.max(values).alias("_best")
    return df.groupBy(*[col(k) for k in key]).agg(best).select(
        *[col(k) for k in key], *[F.col(f"_best.`{c}`").alias(c) for c in rest]
    ).select(*[col(c) for c in df.columns])


def _holds_map(kind: DataType) -> bool:
    if isinstance(kind, ArrayType):
        return _holds_map(kind.elementType)
    if isinstance(kind, StructType):
        return any(_holds_map(f.dataType) for f in kind.fields)
    return isinstance(kind, MapType)


def upsert(target: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """The target after an upsert of ``incoming`` by ``key``.

    ``incoming`` must already hold one row per key (see :func:`dedupe_latest`)
    and no null key.  It may carry fewer columns than the target: supplied
    columns take the incoming values, nulls included, the others keep the
    target's values, and new keys get null there.  Output has the target's
    columns and types.
    """
    key = list(key)
    missing = [c for c in key if c not in incoming.columns]
    if missing:
        raise ValueError(f"incoming rows lack key columns {missing}")
    unknown = [c for c in incoming.columns if c not in target.columns]
    if unknown:
        raise ValueError(f"incoming rows have columns the target lacks: {unknown}")
    types = {f.name: f.dataType for f in target.schema.fields}
    supplied = [c for c in incoming.columns if c not in key]
    inc = incoming.select(
        *[col(c).cast(types[c]).alias(c) for c in incoming.columns], F.lit(True).alias("_incoming")
    )
    joined = target.alias("t").join(inc.alias("i"), on=key, how="full_outer")
    out = []
    for f in target.schema.fields:
        c = f.name
        if c in key:
            out.append(col(c))
        elif c in supplied:
            out.append(F.when(F.col("i._incoming"), col(c, "i")).otherwise(col(c, "t")).alias(c))
        else:
            out.append(col(c, "t").alias(c))
    return joined.select(*out)
