"""Jobs over the tracking records: a new key, a build with all it was made from, a masked copy."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.masking import masked, masked_path
from tableferry.operators.upsert import split_null_keys
from tableferry.plans import artifact_tables as A
from tableferry.plans.closure import builds_behind
from tableferry.sinks.targets import FileTable, suggest_buckets

ACCESS_KEY = ("tracking_key", "store_key", "path", "effect")
_KEY = ", ".join(ACCESS_KEY)
_KEY_SQL = " AND ".join(f"{c} IS NOT NULL" for c in ACCESS_KEY)
REKEYED_RECORDS_SQL = f"""
WITH kept AS (SELECT * FROM tracking_records WHERE {_KEY_SQL}),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY {_KEY}) AS merged,
    row_number() OVER (PARTITION BY {_KEY} ORDER BY recorded_at DESC NULLS LAST, record_id DESC) AS place
  FROM kept),
times AS (
  SELECT {_KEY}, list_sort(list(DISTINCT t) FILTER (WHERE t IS NOT NULL)) AS times
  FROM (SELECT {_KEY}, unnest(list_append(coalesce(access_times, []), accessed_at)) AS t FROM kept) GROUP BY {_KEY})
SELECT r.* EXCLUDE (merged, place) REPLACE (coalesce(t.times, []) AS access_times), r.merged
FROM ranked r LEFT JOIN times t USING ({_KEY}) WHERE r.place = 1
"""


def rekey_tracking_records(spark: SparkSession, root: str) -> DataFrame:
    """Copy the tracking records into a new table keyed by build, store, path and
    effect.  Records that meet under one key become the latest of them, with the
    access times of all; those with a null in the new key go to a side table."""
    A.start(spark)
    staging = A.staging_area(spark, "rekey")
    records = A.table(spark, root, "tracking_records")
    loadable, refused = split_null_keys(records, ACCESS_KEY)
    staging.write_snapshot(refused, "records_without_key")
    rest = [c for c in records.columns if c not in (*ACCESS_KEY, "access_times")]
    none = F.array().cast("array<timestamp>")
    times = F.array_compact(F.array_append(F.coalesce("access_times", none), F.col("accessed_at")))
    merged = loadable.groupBy(*ACCESS_KEY).agg(
        F.max_by(F.struct(*rest), F.struct("recorded_at", "record_id")).alias("latest"),
        # equal lists are dropped before the shuffle
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(times)))).alias("access_times"),
        F.count("*").alias("merged"),
    )
    columns = [F.col(f"latest.{c}").alias(c) if c in rest else F.col(c) for c in records.columns]
    path = f"{root}/tracking_records.parquet"
    return FileTable.create(
        spark, staging.root + "/_target/accesses", ACCESS_KEY, merged.select(*columns, "merged"), suggest_buckets(spark, path)
    ).read()


EXPORTED_BUILD = "build-nightly-main"
BUILD_CLOSURE_SQL = f"""
WITH RECURSIVE uses AS (
  SELECT DISTINCT d.tracking_key AS build, u.tracking_key AS used
  FROM tracking_records d JOIN tracking_records u ON d.store_key = u.store_key AND d.path = u.path
  WHERE d.effect = 'DOWNLOAD' AND u.effect = 'UPLOAD' AND d.tracking_key <> u.tracking_key),
behind(build, distance) USING KEY (build) AS (
  SELECT '{EXPORTED_BUILD}', 0
  UNION
  SELECT u.used, b.distance + 1 FROM behind b JOIN uses u ON u.build = b.build
  WHERE NOT EXISTS (SELECT 1 FROM recurring.behind r WHERE r.build = u.used))
SELECT t.*, b.distance FROM tracking_records t JOIN behind b ON t.tracking_key = b.build
"""


def export_build_closure(spark: SparkSession, root: str) -> DataFrame:
    """Stage the tracking records of the nightly build and of every build it was
    made from, directly or through others, with how far away each build is."""
    A.start(spark)
    staging = A.staging_area(spark, "build-closure")
    records = A.table(spark, root, "tracking_records")
    builds = builds_behind(records, EXPORTED_BUILD, A.staging_area(spark, "builds"))
    staging.write_snapshot(records.join(builds, "tracking_key").select(*records.columns, "distance"), "tracking_records")
    return staging.read_snapshot("tracking_records")


PATH_ROWS_SQL = """
WITH p AS (SELECT filesystem, parent_path || filename AS path, count(*) AS n FROM path_map GROUP BY ALL)
SELECT record_id, coalesce(n, 0)::BIGINT AS path_rows
FROM tracking_records t LEFT JOIN p ON t.store_key = p.filesystem AND t.path = p.path
"""


def export_masked_copy(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Stage the path map and the tracking records without any name of a store,
    build or path, and report how many path map rows each record still matches.

    The secret is drawn anew for each copy and stored nowhere, unless one is given
    so that several copies match.
    """
    A.start(spark)
    secret = secret or secrets.token_hex(32)
    staging = A.staging_area(spark, "masked")

    def name(column: str, kind: str):
        return masked(F.col(column), secret, kind).alias(column)

    # a path is masked whole, then cut where the folder ended
    parts = F.split(masked_path(F.concat("parent_path", "filename"), secret), "/", -1)
    depth = F.size(F.split("parent_path", "/", -1)) - 1
    folder = F.array_join(F.concat(F.slice(parts, F.lit(1), depth), F.array(F.lit(""))), "/")
    path_map = A.table(spark, root, "path_map").withColumns(
        {
            "filesystem": name("filesystem", "store"),
            "parent_path": folder,
            "filename": F.array_join(F.slice(parts, depth + 1, F.size(parts)), "/"),
        }
    )
    records = A.table(spark, root, "tracking_records").withColumns(
        {
            "tracking_key": name("tracking_key", "build"),
            "store_key": name("store_key", "store"),
            "path": masked_path(F.col("path"), secret),
            # addresses spell out stores and paths
            "origin_url": name("origin_url", "url"),
            "local_url": name("local_url", "url"),
        }
    )
    staging.write_snapshot(path_map, "path_map")
    staging.write_snapshot(records, "tracking_records")
    paths = staging.read_snapshot("path_map").groupBy(
        F.col("filesystem").alias("store_key"), F.concat("parent_path", "filename").alias("path")
    ).agg(F.count("*").alias("path_rows"))
    return staging.read_snapshot("tracking_records").join(paths, ["store_key", "path"], "left").select(
        "record_id", "tracking_key", "store_key", "path", F.coalesce("path_rows", F.lit(0)).alias("path_rows")
    )
