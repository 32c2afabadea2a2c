"""Jobs about the stored content behind the path map: what it takes up, and what to copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.dealing import deal_evenly
from tableferry.operators.folders import usage_by_folder
from tableferry.plans import artifact_tables as A

FOLDER_USAGE_SQL = """
WITH placed AS (
  SELECT filesystem, file_id, coalesce(size, 0) AS size,
    unnest([parent_path[:i] for i in range(1, length(parent_path) + 1) if parent_path[i] = '/']) AS folder
  FROM path_map),
contents AS (
  SELECT filesystem, folder, count(*) AS files, sum(size) AS bytes,
    CASE WHEN file_id IS NULL THEN sum(size) ELSE max(size) END AS stored
  FROM placed GROUP BY filesystem, folder, file_id)
SELECT filesystem, folder, sum(files)::BIGINT AS files, sum(bytes)::BIGINT AS bytes, sum(stored)::BIGINT AS stored_bytes
FROM contents GROUP BY filesystem, folder
"""


def folder_usage(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and bytes really stored below every folder of every store,
    to see before a migration or a clean-up where the space goes."""
    A.start(spark)
    return usage_by_folder(A.table(spark, root, "path_map"), "filesystem", "parent_path", "size", "file_id")


COPY_BATCHES = 16
CONTENT_TO_COPY_SQL = """
SELECT file_storage, max(greatest(coalesce(size, 0), 0))::BIGINT AS bytes, count(*)::BIGINT AS paths
FROM path_map
WHERE file_storage IS NOT NULL
  AND file_storage NOT IN (SELECT file_storage FROM target_path_map WHERE file_storage IS NOT NULL)
GROUP BY file_storage
"""


def plan_content_copy(spark: SparkSession, root: str) -> DataFrame:
    """The stored files that the migrated path map names and the target cluster
    lacks, each once, dealt to 16 copy batches of about equal size."""
    A.start(spark)
    size = F.greatest(F.coalesce("size", F.lit(0)), F.lit(0))
    files = A.table(spark, root, "path_map").where(F.col("file_storage").isNotNull()).groupBy("file_storage").agg(
        F.max(size).alias("bytes"), F.count("*").alias("paths")
    )
    lacking = files.join(A.table(spark, root, "target_path_map").select("file_storage"), "file_storage", "left_anti")
    return deal_evenly(lacking, "file_storage", "bytes", COPY_BATCHES)
