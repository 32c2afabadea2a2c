"""Staging jobs over the artifact store's tables: sinks, layouts, inventory.

Snapshot runs accumulate under an id and never replace each other; the
shared location of a table shows only its newest complete write.  Every run
stores its schema and is marked complete last, so reading back returns the
table with its types and values, CSV included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.plans import artifact_tables as A
from tableferry.plans.staged_files import staged_inventory

PATH_MAP_SQL = "SELECT * FROM path_map"
TRACKING_RECORDS_SQL = "SELECT * FROM tracking_records"


def path_map_csv_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Stage the path map twice as CSV snapshot runs of one id and read back
    the newest complete run, losslessly."""
    A.start(spark)
    staging = A.staging_area(spark, "snapshot-csv")
    pm = A.source(spark, root).read(*A.ADDRESS["path_map"])
    staging.write_snapshot(pm, "path_map", "csv")
    staging.write_snapshot(pm, "path_map", "csv")
    return staging.read_snapshot("path_map")


def records_parquet_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Stage the tracking records twice as Parquet snapshot runs of one id and
    read back the newest complete run."""
    A.start(spark)
    staging = A.staging_area(spark, "snapshot-parquet")
    tr = A.source(spark, root).read(*A.ADDRESS["tracking_records"])
    staging.write_snapshot(tr, "tracking_records", "parquet")
    staging.write_snapshot(tr, "tracking_records", "parquet")
    return staging.read_snapshot("tracking_records")


HOSTED_STORES_SQL = "SELECT * FROM store_registry WHERE store_type = 'hosted'"


def shared_registry_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the remote stores, then the hosted stores, as CSV to the shared
    location of the registry; reading it back shows only the hosted ones."""
    A.start(spark)
    staging = A.staging_area(spark, "shared-csv")
    reg = A.source(spark, root).read(*A.ADDRESS["store_registry"])
    keyspace, table = A.ADDRESS["store_registry"]
    staging.write_shared(reg.where("store_type = 'remote'"), keyspace, table, "csv")
    staging.write_shared(reg.where("store_type = 'hosted'"), keyspace, table, "csv")
    return staging.read_shared(keyspace, table)


PATHS_FROM_2024_SQL = "SELECT * FROM path_map WHERE creation >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"


def shared_paths_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write the path map rows before 2024, then those from 2024, as Parquet
    to the shared location of the path map; only the second write remains
    visible."""
    A.start(spark)
    staging = A.staging_area(spark, "shared-parquet")
    pm = A.source(spark, root).read(*A.ADDRESS["path_map"])
    keyspace, table = A.ADDRESS["path_map"]
    staging.write_shared(pm.where("creation < '2024-01-01'"), keyspace, table, "parquet")
    staging.write_shared(pm.where("creation >= '2024-01-01'"), keyspace, table, "parquet")
    return staging.read_shared(keyspace, table)


def staged_tables_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stage the path map and tracking records as Parquet and the registry as
    CSV, then report data files, bytes and rows per staged dataset."""
    A.start(spark)
    staging = A.staging_area(spark, "inventory")
    src = A.source(spark, root)
    staging.write_snapshot(src.read(*A.ADDRESS["path_map"]), "path_map", "parquet")
    staging.write_snapshot(src.read(*A.ADDRESS["tracking_records"]), "tracking_records", "parquet")
    staging.write_snapshot(src.read(*A.ADDRESS["store_registry"]), "store_registry", "csv")
    return staged_inventory(spark, staging.root)
