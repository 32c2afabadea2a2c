"""Levelling two copies of a table that both changed since they last agreed."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import col
from tableferry.operators.upsert import refuse_null_keys
from tableferry.sinks.targets import FileTable

TO_NEW, TO_OLD, CONFLICT = "to_new", "to_old", "conflict"


def last_agreed(transferred: DataFrame, key: Sequence[str], run_col: str) -> DataFrame:
    """For each key the rows of the last run that transferred it, equal rows once."""
    columns = [c for c in transferred.columns if c != run_col]
    rows = refuse_null_keys(transferred, key).groupBy(*columns).agg(F.max(run_col).alias("_run"))
    newest = F.max("_run").over(Window.partitionBy(*key))
    return rows.withColumn("_newest", newest).where("_run = _newest").select(*columns)


def changes_to_exchange(old: DataFrame, new: DataFrame, agreed: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row for each key that two tables don't hold alike.

    ``action``: ``to_new`` if only the old table changed the key since ``agreed``,
    ``to_old`` if only the new one did, else ``conflict``; ``removed``: whether the
    change is a deletion; then the values to take over, null for deletions and
    conflicts.  ``agreed`` may hold several rows for a key, each of which counts as
    unchanged.

    All rows are grouped by key and values first, so equal rows are reduced before
    the shuffle; what is left of a key is one row per version.
    """
    values = [c for c in old.columns if c not in key]
    sides = {"old": old, "new": new, "agreed": agreed}
    tagged = None
    for side, rows in sides.items():
        part = rows.select(*map(col, key), F.struct(*map(col, values)).alias("row"), *[F.lit(s == side).alias(s) for s in sides])
        tagged = part if tagged is None else tagged.union(part)
    versions = tagged.groupBy(*map(col, key), "row").agg(*[F.bool_or(s).alias(s) for s in sides])
    keys = versions.groupBy(*map(col, key)).agg(
        F.bool_or(F.col("old") & F.col("new")).alias("alike"),
        F.bool_or("agreed").alias("agreed"),
        *[F.bool_or(s).alias(s) for s in ("old", "new")],
        *[F.bool_or(F.col(s) & F.col("agreed")).alias(f"{s}_agreed") for s in ("old", "new")],
        *[F.max(F.when(F.col(s), F.col("row"))).alias(f"{s}_row") for s in ("old", "new")],
    )
    kept = {s: F.when(F.col(s), F.col(f"{s}_agreed")).otherwise(~F.col("agreed")) for s in ("old", "new")}
    action = F.when(kept["new"] & ~kept["old"], TO_NEW).when(kept["old"] & ~kept["new"], TO_OLD).otherwise(CONFLICT)
    taken = F.when(F.col("action") == TO_NEW, F.col("old_row")).when(F.col("action") == TO_OLD, F.col("new_row"))
    changed = keys.where(~F.col("alike") & (F.col("old") | F.col("new"))).withColumn("action", action).withColumn("taken", taken)
    removed = (F.col("action") != CONFLICT) & F.col("taken").isNull()
    return changed.select(*map(col, key), "action", removed.alias("removed"), *[F.col(f"taken.`{c}`").alias(c) for c in values])


def exchange_changes(old: FileTable, new: FileTable, changes: DataFrame) -> None:
    """Write each table's own changes into the other one, deletions included;
    conflicting keys stay as they are in both."""
    for action, table in ((TO_NEW, new), (TO_OLD, old)):
        own = changes.where(F.col("action") == action)
        table.load(own.where("not removed").drop("action", "removed"), note={"exchanged": ["load"]})
        table.delete(own.where("removed"), note={"exchanged": ["delete"]})
