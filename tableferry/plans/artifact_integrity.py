"""Integrity and sizing checks over the artifact store's tables.

They answer questions asked around a migration: how the path map is spread
over stores (to size slices and parallelism), whether the content index
(``reverse_map``) still points at existing paths with the right content,
and which tracking records refer to paths the path map does not hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.plans import artifact_tables as A

STORE_VOLUME_SQL = """
SELECT p.filesystem, count(*)::BIGINT AS rows, coalesce(sum(p.size), 0)::BIGINT AS bytes,
  count(DISTINCT p.file_id)::BIGINT AS contents, count(*) FILTER (WHERE p.creation IS NULL)::BIGINT AS no_creation_rows,
  p.filesystem IN (SELECT store_key FROM store_registry) AS registered
FROM path_map p GROUP BY p.filesystem
"""


def store_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per store of the path map: rows, bytes, distinct contents, rows with
    no creation time and whether the registry knows the store.

    A hot store is aggregated map-side first; the distinct count is planned
    on (store, content) before the per-store step, so it spreads over tasks.
    The registry flag is a semi join against the small registry.
    """
    A.start(spark)
    pm = A.table(spark, root, "path_map")
    registry = A.table(spark, root, "store_registry").select(F.col("store_key").alias("filesystem"))
    per_store = pm.groupBy("filesystem").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_distinct("file_id").alias("contents"),
        F.count_if(F.col("creation").isNull()).alias("no_creation_rows"),
    )
    known = registry.distinct().withColumn("registered", F.lit(True))
    return per_store.join(known, "filesystem", "left").select(
        "filesystem", "rows", "bytes", "contents", "no_creation_rows",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )


DANGLING_REVERSE_SQL = """
WITH r AS (SELECT file_id, generate_subscripts(paths, 1) AS position, unnest(paths) AS path FROM reverse_map),
p AS (SELECT filesystem || ':' || parent_path || filename AS path, file_id FROM path_map)
SELECT r.file_id, r.position::INT AS position, r.path,
  CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.path = r.path) THEN 'other_content' ELSE 'missing' END AS status
FROM r
WHERE r.path IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p WHERE p.path = r.path AND p.file_id = r.file_id)
"""


def dangling_reverse_paths(spark: SparkSession, root: str) -> DataFrame:
    """Paths listed in the reverse map that name no path map row
    (``missing``) or a row holding other content (``other_content``).

    A path is the store key, ``:``, then the parent path followed directly
    by the file name.  The path map is reduced to one row per path with the
    set of contents found there; the exploded lists join it on the path,
    reusing that partitioning.
    """
    A.start(spark)
    pm = A.table(spark, root, "path_map")
    at_path = pm.groupBy(F.concat("filesystem", F.lit(":"), "parent_path", "filename").alias("path")).agg(
        F.collect_set("file_id").alias("contents")
    )
    listed = (
        A.table(spark, root, "reverse_map")
        .select("file_id", F.posexplode("paths").alias("pos", "path"))
        .where(F.col("path").isNotNull())
    )
    joined = listed.join(at_path, "path", "left")
    status = (
        F.when(F.col("contents").isNull(), F.lit("missing"))
        .when(~F.array_contains("contents", F.col("file_id")), F.lit("other_content"))
    )
    return (
        joined.select("file_id", (F.col("pos") + 1).cast("int").alias("position"), "path", status.alias("status"))
        .where(F.col("status").isNotNull())
    )


ORPHAN_RECORDS_SQL = """
SELECT record_id, tracking_key, store_key, path FROM tracking_records t
WHERE NOT EXISTS (SELECT 1 FROM path_map p WHERE p.filesystem = t.store_key AND p.parent_path || p.filename = t.path)
"""


def orphan_tracking_records(spark: SparkSession, root: str) -> DataFrame:
    """Tracking records whose store and path match no path map row (a null
    store or path matches nothing).  An anti join on (store, path); a path
    accessed by a large share of records is split by adaptive skew handling
    rather than held by one task."""
    A.start(spark)
    pm = A.table(spark, root, "path_map").select(
        F.col("filesystem").alias("store_key"), F.concat("parent_path", "filename").alias("path")
    )
    tr = A.table(spark, root, "tracking_records").select("record_id", "tracking_key", "store_key", "path")
    return tr.join(pm, ["store_key", "path"], "left_anti").select("record_id", "tracking_key", "store_key", "path")
