"""Jobs that keep two clusters' path maps level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.plans import artifact_tables as A
from tableferry.plans.merge import changes_to_exchange, exchange_changes, last_agreed
from tableferry.sinks.targets import FileTable, suggest_buckets

_SAME_KEY = "a.filesystem = b.filesystem AND a.parent_path = b.parent_path AND a.filename = b.filename"
_VALUES = "(creation, size, file_id, file_storage, checksum)"
MERGE_CLUSTERS_SQL = f"""
WITH agreed AS (
  SELECT filesystem, parent_path, filename, {_VALUES} AS v FROM staged_path_map
  WHERE run_complete AND filesystem IS NOT NULL AND parent_path IS NOT NULL AND filename IS NOT NULL
  QUALIFY run_id = max(run_id) OVER (PARTITION BY filesystem, parent_path, filename)),
keys AS (
  SELECT filesystem, parent_path, filename, bool_or(side = 'old') AS old, bool_or(side = 'new') AS new,
    any_value(v) FILTER (WHERE side = 'old') AS old_v, any_value(v) FILTER (WHERE side = 'new') AS new_v
  FROM (SELECT 'old' AS side, *, {_VALUES} AS v FROM path_map UNION ALL SELECT 'new', *, {_VALUES} FROM target_path_map)
  GROUP BY ALL),
changes AS (
  SELECT a.*,
    CASE WHEN old THEN EXISTS (SELECT 1 FROM agreed b WHERE {_SAME_KEY} AND b.v IS NOT DISTINCT FROM old_v)
         ELSE NOT EXISTS (SELECT 1 FROM agreed b WHERE {_SAME_KEY}) END AS old_kept,
    CASE WHEN new THEN EXISTS (SELECT 1 FROM agreed b WHERE {_SAME_KEY} AND b.v IS NOT DISTINCT FROM new_v)
         ELSE NOT EXISTS (SELECT 1 FROM agreed b WHERE {_SAME_KEY}) END AS new_kept
  FROM keys a WHERE NOT (old AND new AND old_v IS NOT DISTINCT FROM new_v)),
decided AS (
  SELECT *, CASE WHEN new_kept AND NOT old_kept THEN 'to_new' WHEN old_kept AND NOT new_kept THEN 'to_old' ELSE 'conflict' END AS action
  FROM changes)
SELECT filesystem, parent_path, filename, action,
  (action = 'to_new' AND NOT old) OR (action = 'to_old' AND NOT new) AS removed,
  t[1] AS creation, t[2] AS size, t[3] AS file_id, t[4] AS file_storage, t[5] AS checksum
FROM (SELECT *, CASE action WHEN 'to_new' THEN old_v WHEN 'to_old' THEN new_v END AS t FROM decided)
"""


def merge_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Level the old and the new cluster's path maps, which both took writes since
    the last transfer: each takes over the other's changes.  Returns the changes
    and the conflicts, which stay as they are on both sides."""
    A.start(spark)
    staging = A.staging_area(spark, "merge")
    old, new = (
        FileTable.adopt(spark, f"{staging.root}/_{side}/path_map", A.PATH_MAP_KEY, path, buckets=suggest_buckets(spark, path))
        for side, path in (("old", f"{root}/path_map.parquet"), ("new", f"{root}/target_path_map.parquet"))
    )
    agreed = last_agreed(A.complete_staged(spark, root).drop("run_complete"), A.PATH_MAP_KEY, "run_id")
    # staged first: what is written must not depend on tables that change meanwhile
    staging.write_snapshot(changes_to_exchange(old.read(), new.read(), agreed, A.PATH_MAP_KEY), "changes")
    changes = staging.read_snapshot("changes")
    exchange_changes(old, new, changes)
    return changes
