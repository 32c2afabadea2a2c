"""Import-side jobs over the artifact store's staged and target path maps.

``staged_path_map`` is a staging area seen as one table: the rows of every
export run, tagged with ``run_id`` and ``run_complete``.  ``target_path_map``
is the target cluster's path map before a load; loads never modify it but
write new versions of a file-backed target that starts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.compare import diff_by_key
from tableferry.operators.profiling import duplicate_keys, estimate_distinct_keys, runs_summary
from tableferry.operators.upsert import dedupe_latest, refuse_null_keys, split_null_keys
from tableferry.plans import artifact_tables as A
from tableferry.plans.cut_over import level_with_source
from tableferry.plans.load import RunProgress, import_runs
from tableferry.plans.migrate import arrival_report
from tableferry.sinks.targets import FileTable, suggest_buckets
from tableferry.sources.staging import StagingArea
from tableferry.spec import TableEntry, TransferJob, WriteTuning

# The run loaded by the single-run loads.
LOADED_RUN = 1730456789012
# Write tuning of the path map loads.
PATH_MAP_TUNING = WriteTuning("QUORUM", 500, 1048576, 5)

_KEY_SQL = "filesystem IS NOT NULL AND parent_path IS NOT NULL AND filename IS NOT NULL"
_JOIN_SQL = "t.filesystem = i.filesystem AND t.parent_path = i.parent_path AND t.filename = i.filename"


def existing_target(spark: SparkSession, root: str, staging: StagingArea) -> FileTable:
    """A file-backed target whose first version is the target cluster's
    path map as given (registered in place, not copied); later versions are
    bucketed by key, sized from the table."""
    path = f"{root}/target_path_map.parquet"
    return FileTable.adopt(
        spark, staging.root + "/_target/path_map", A.PATH_MAP_KEY, path, buckets=suggest_buckets(spark, path)
    )


# -- reading the staging area -------------------------------------------------

ALL_RUNS_SQL = """
SELECT run_id, filesystem, parent_path, filename, creation, size, file_id, file_storage, checksum
FROM staged_path_map WHERE run_complete
"""


def read_complete_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every complete run, repeats kept, with its run id."""
    A.start(spark)
    return A.complete_staged(spark, root).select("run_id", *A.PATH_MAP_COLUMNS)


LATEST_RUN_SQL = """
SELECT run_id, filesystem, parent_path, filename, creation, size, file_id, file_storage, checksum
FROM staged_path_map
WHERE run_id = (SELECT max(run_id) FROM staged_path_map WHERE run_complete)
"""


def read_newest_run(spark: SparkSession, root: str) -> DataFrame:
    """Only the newest complete run, repeats kept.  The newest run id is a
    scalar subquery; the scan filters on it."""
    A.start(spark)
    staged = A.table(spark, root, "staged_path_map")
    newest = staged.where("run_complete").select(F.max("run_id")).scalar()
    return staged.where(F.col("run_id") == newest).select("run_id", *A.PATH_MAP_COLUMNS)


RUNS_SUMMARY_SQL = f"""
SELECT run_id, bool_and(run_complete) AS run_complete, count(*)::BIGINT AS rows,
  count(DISTINCT CASE WHEN {_KEY_SQL} THEN (filesystem, parent_path, filename) END)::BIGINT AS keys,
  count(*) FILTER (WHERE NOT ({_KEY_SQL}))::BIGINT AS null_key_rows
FROM staged_path_map GROUP BY run_id
"""


def summarize_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of the staging area with completeness, rows, distinct keys and
    rows with a null key column."""
    A.start(spark)
    return runs_summary(A.table(spark, root, "staged_path_map"), A.PATH_MAP_KEY)


DEDUPE_SQL = f"""
SELECT run_id, filesystem, parent_path, filename, creation, size, file_id, file_storage, checksum FROM (
  SELECT *, row_number() OVER (PARTITION BY filesystem, parent_path, filename
                               ORDER BY run_id DESC, creation DESC, size DESC, file_id DESC,
                                        file_storage DESC, checksum DESC) AS rn
  FROM staged_path_map WHERE run_complete AND {_KEY_SQL})
WHERE rn = 1
"""


def newest_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One row per key over all complete runs, the newest run winning."""
    A.start(spark)
    staged = refuse_null_keys(A.complete_staged(spark, root).select("run_id", *A.PATH_MAP_COLUMNS), A.PATH_MAP_KEY)
    return dedupe_latest(staged, A.PATH_MAP_KEY, ["run_id"]).select("run_id", *A.PATH_MAP_COLUMNS)


QUARANTINE_SQL = f"""
SELECT run_id, filesystem, parent_path, filename, creation, size, file_id, file_storage, checksum,
  list_filter([CASE WHEN filesystem IS NULL THEN 'filesystem' END,
               CASE WHEN parent_path IS NULL THEN 'parent_path' END,
               CASE WHEN filename IS NULL THEN 'filename' END], lambda x: x IS NOT NULL) AS null_keys
FROM staged_path_map WHERE run_complete AND NOT ({_KEY_SQL})
"""


def quarantine_incomplete_keys(spark: SparkSession, root: str) -> DataFrame:
    """Split complete staged rows into loadable rows and a quarantine of rows
    with a null key column; the quarantine is staged as a side table and
    returned, the loadable rows go on to a load of the target."""
    A.start(spark)
    staging = A.staging_area(spark, "quarantine")
    staged = A.complete_staged(spark, root).select("run_id", *A.PATH_MAP_COLUMNS)
    loadable, quarantine = split_null_keys(staged, A.PATH_MAP_KEY)
    staging.write_snapshot(quarantine, "path_map_quarantine")
    target = existing_target(spark, root, staging)
    import_runs(target, loadable, RunProgress(spark, staging.root + "/_loaded"), PATH_MAP_TUNING, complete_col=None)
    return staging.read_snapshot("path_map_quarantine")


DUPLICATE_KEYS_SQL = f"""
SELECT filesystem, parent_path, filename, count(*)::BIGINT AS copies, count(DISTINCT run_id)::BIGINT AS runs,
  count(DISTINCT (creation, size, file_id, file_storage, checksum))::BIGINT AS versions
FROM staged_path_map WHERE run_complete AND {_KEY_SQL}
GROUP BY filesystem, parent_path, filename HAVING count(*) > 1
"""


def duplicate_staged_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys staged more than once, with copies, runs and distinct versions."""
    A.start(spark)
    staged = refuse_null_keys(A.complete_staged(spark, root), A.PATH_MAP_KEY)
    return duplicate_keys(staged, A.PATH_MAP_KEY, "run_id", A.PATH_MAP_VALUES)


def estimate_path_map_keys(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct keys of the source, target and staged path maps
    (complete runs, complete keys), from mergeable sketches in one job."""
    A.start(spark)
    staged = refuse_null_keys(A.complete_staged(spark, root), A.PATH_MAP_KEY)
    return estimate_distinct_keys(
        {
            "path_map": A.table(spark, root, "path_map"),
            "target_path_map": A.table(spark, root, "target_path_map"),
            "staged_path_map": staged,
        },
        A.PATH_MAP_KEY,
    )


# -- comparing ---------------------------------------------------------------

_DIFFERING_SQL = """list_filter([
    CASE WHEN s.checksum IS DISTINCT FROM t.checksum THEN 'checksum' END,
    CASE WHEN s.creation IS DISTINCT FROM t.creation THEN 'creation' END,
    CASE WHEN s.file_id IS DISTINCT FROM t.file_id THEN 'file_id' END,
    CASE WHEN s.file_storage IS DISTINCT FROM t.file_storage THEN 'file_storage' END,
    CASE WHEN s.size IS DISTINCT FROM t.size THEN 'size' END], lambda x: x IS NOT NULL)"""

RECONCILE_SQL = f"""
SELECT * FROM (
  SELECT coalesce(s.filesystem, t.filesystem) AS filesystem, coalesce(s.parent_path, t.parent_path) AS parent_path,
    coalesce(s.filename, t.filename) AS filename,
    CASE WHEN t.filesystem IS NULL THEN 'missing' WHEN s.filesystem IS NULL THEN 'extra'
         WHEN len({_DIFFERING_SQL}) > 0 THEN 'different' END AS status,
    CASE WHEN s.filesystem IS NOT NULL AND t.filesystem IS NOT NULL THEN {_DIFFERING_SQL} ELSE []::VARCHAR[] END AS differing
  FROM path_map s FULL OUTER JOIN target_path_map t
    ON s.filesystem = t.filesystem AND s.parent_path = t.parent_path AND s.filename = t.filename)
WHERE status IS NOT NULL
"""


def reconcile_path_maps(spark: SparkSession, root: str) -> DataFrame:
    """Every key missing from the target, extra in it, or different."""
    A.start(spark)
    return diff_by_key(
        A.table(spark, root, "path_map"), A.table(spark, root, "target_path_map"), A.PATH_MAP_KEY, A.PATH_MAP_VALUES
    )


VERIFY_STAGED_SQL = f"""
WITH staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY filesystem, parent_path, filename
                                 ORDER BY run_id DESC, creation DESC, size DESC, file_id DESC,
                                          file_storage DESC, checksum DESC) AS rn
    FROM staged_path_map WHERE run_complete AND {_KEY_SQL}) WHERE rn = 1)
SELECT * FROM (
  SELECT coalesce(s.filesystem, t.filesystem) AS filesystem, coalesce(s.parent_path, t.parent_path) AS parent_path,
    coalesce(s.filename, t.filename) AS filename,
    CASE WHEN t.filesystem IS NULL THEN 'missing' WHEN s.filesystem IS NULL THEN 'removed'
         WHEN len({_DIFFERING_SQL}) > 0 THEN 'different' END AS status,
    CASE WHEN s.filesystem IS NOT NULL AND t.filesystem IS NOT NULL THEN {_DIFFERING_SQL} ELSE []::VARCHAR[] END AS differing
  FROM path_map s FULL OUTER JOIN staged t
    ON s.filesystem = t.filesystem AND s.parent_path = t.parent_path AND s.filename = t.filename)
WHERE status IS NOT NULL
"""


def verify_staging(spark: SparkSession, root: str) -> DataFrame:
    """Compare the staged path map (newest complete run per key) with the
    source: keys not staged, keys since removed, rows staged with other
    values."""
    A.start(spark)
    staged = refuse_null_keys(A.complete_staged(spark, root).select("run_id", *A.PATH_MAP_COLUMNS), A.PATH_MAP_KEY)
    newest = dedupe_latest(staged, A.PATH_MAP_KEY, ["run_id"])
    return diff_by_key(
        A.table(spark, root, "path_map"), newest, A.PATH_MAP_KEY, A.PATH_MAP_VALUES, only_right="removed"
    )


# -- loading ------------------------------------------------------------------

IMPORT_ALL_RUNS_SQL = f"""
WITH i AS (
  SELECT filesystem, parent_path, filename, creation, size, file_id, file_storage, checksum FROM (
    SELECT *, row_number() OVER (PARTITION BY filesystem, parent_path, filename
                                 ORDER BY run_id DESC, creation DESC, size DESC, file_id DESC,
                                          file_storage DESC, checksum DESC) AS rn
    FROM staged_path_map WHERE run_complete AND {_KEY_SQL}) WHERE rn = 1)
SELECT * FROM target_path_map t WHERE NOT EXISTS (SELECT 1 FROM i WHERE {_JOIN_SQL})
UNION ALL SELECT * FROM i
"""


def import_staged_runs(spark: SparkSession, root: str) -> DataFrame:
    """Load every complete staged run into the existing target as an upsert
    by key, runs in increasing order; return the target afterwards."""
    A.start(spark)
    staging = A.staging_area(spark, "import")
    target = existing_target(spark, root, staging)
    progress = RunProgress(spark, staging.root + "/_loaded")
    import_runs(target, A.table(spark, root, "staged_path_map"), progress, PATH_MAP_TUNING)
    return target.read()


LOAD_ONE_RUN_SQL = f"""
WITH i AS (
  SELECT filesystem, parent_path, filename, creation, size, file_id, file_storage, checksum FROM (
    SELECT *, row_number() OVER (PARTITION BY filesystem, parent_path, filename
                                 ORDER BY creation DESC, size DESC, file_id DESC, file_storage DESC, checksum DESC) AS rn
    FROM staged_path_map WHERE run_id = {LOADED_RUN} AND {_KEY_SQL}) WHERE rn = 1)
SELECT * FROM target_path_map t WHERE NOT EXISTS (SELECT 1 FROM i WHERE {_JOIN_SQL})
UNION ALL SELECT * FROM i
"""


def _one_run(spark: SparkSession, root: str) -> DataFrame:
    return A.table(spark, root, "staged_path_map").where(F.col("run_id") == LOADED_RUN).select(*A.PATH_MAP_COLUMNS)


def load_one_run(spark: SparkSession, root: str) -> DataFrame:
    """Load one staged run into the existing target by key; rows with a null
    key column are refused.  Returns the target afterwards."""
    A.start(spark)
    staging = A.staging_area(spark, "load")
    target = existing_target(spark, root, staging)
    target.load(_one_run(spark, root), PATH_MAP_TUNING)
    return target.read()


def load_one_run_twice(spark: SparkSession, root: str) -> DataFrame:
    """Load the same staged run twice; the second load changes nothing."""
    A.start(spark)
    staging = A.staging_area(spark, "reload")
    target = existing_target(spark, root, staging)
    target.load(_one_run(spark, root), PATH_MAP_TUNING)
    target.load(_one_run(spark, root), PATH_MAP_TUNING)
    return target.read()


CUT_OVER_SQL = f"""
SELECT * FROM path_map
UNION ALL
SELECT * FROM target_path_map t
WHERE NOT EXISTS (SELECT 1 FROM path_map i WHERE {_JOIN_SQL})
  AND NOT EXISTS (SELECT 1 FROM staged_path_map i WHERE run_complete AND {_JOIN_SQL})
"""


def cut_over_path_map(spark: SparkSession, root: str) -> DataFrame:
    """Load every complete run into the existing target, then bring it level
    with the source: changed rows are loaded, rows removed at the source are
    deleted, and rows written at the target itself stay."""
    A.start(spark)
    target = existing_target(spark, root, A.staging_area(spark, "cut-over"))
    import_runs(target, A.table(spark, root, "staged_path_map"), tuning=PATH_MAP_TUNING)
    level_with_source(target, A.table(spark, root, "path_map"), A.complete_staged(spark, root), PATH_MAP_TUNING)
    return target.read()


PARTIAL_COLUMNS = ("filesystem", "parent_path", "filename", "size", "checksum")
LOAD_PARTIAL_COLUMNS_SQL = f"""
WITH i AS (
  SELECT filesystem, parent_path, filename, size, checksum FROM (
    SELECT *, row_number() OVER (PARTITION BY filesystem, parent_path, filename
                                 ORDER BY size DESC, checksum DESC) AS rn
    FROM staged_path_map WHERE run_id = {LOADED_RUN} AND {_KEY_SQL}) WHERE rn = 1)
SELECT coalesce(i.filesystem, t.filesystem) AS filesystem, coalesce(i.parent_path, t.parent_path) AS parent_path,
  coalesce(i.filename, t.filename) AS filename, t.creation,
  CASE WHEN i.filesystem IS NOT NULL THEN i.size ELSE t.size END AS size,
  t.file_id, t.file_storage,
  CASE WHEN i.filesystem IS NOT NULL THEN i.checksum ELSE t.checksum END AS checksum
FROM target_path_map t FULL OUTER JOIN i ON {_JOIN_SQL}
"""


def load_partial_columns(spark: SparkSession, root: str) -> DataFrame:
    """Upsert incoming rows that carry only the key, size and checksum; the
    target keeps its other columns, new keys get nulls there."""
    A.start(spark)
    staging = A.staging_area(spark, "partial")
    target = existing_target(spark, root, staging)
    target.load(_one_run(spark, root).select(*PARTIAL_COLUMNS), PATH_MAP_TUNING)
    return target.read()


# -- whole migration ------------------------------------------------------------

MIGRATE_FOUR_TABLES_SQL = """
SELECT 'store_registry' AS table_name, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS target_rows, 0::BIGINT AS mismatched FROM store_registry
UNION ALL SELECT 'path_map', count(*)::BIGINT, count(*)::BIGINT, 0::BIGINT FROM path_map
UNION ALL SELECT 'reverse_map', count(*)::BIGINT, count(*)::BIGINT, 0::BIGINT FROM reverse_map
UNION ALL SELECT 'tracking_records', count(*)::BIGINT, count(*)::BIGINT, 0::BIGINT FROM tracking_records
"""


def four_table_job(name: str = "migrate-four-tables") -> TransferJob:
    """Whole-table migration: the registry and the tracking records staged
    as CSV, the path map and the reverse map as Parquet."""
    entries = []
    for name_, fmt in (
        ("store_registry", "csv"),
        ("path_map", "parquet"),
        ("reverse_map", "parquet"),
        ("tracking_records", "csv"),
    ):
        ks, tb = A.ADDRESS[name_]
        entries.append(
            TableEntry(ks, tb, temp_view=tb, id=name_, key=A.KEYS[name_], file_format=fmt, tuning=PATH_MAP_TUNING)
        )
    return TransferJob(name=name, tables=tuple(entries), shared_storage=False, file_format="parquet")


def migrate_four_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export four tables whole, stage them with their schemas, load each
    into an empty target by its primary key, and report per table the
    source rows, target rows and rows without an identical counterpart."""
    from tableferry.plans.export import export_tables
    from tableferry.plans.load import import_tables

    A.start(spark)
    staging = A.staging_area(spark, "migrate-all")
    job = four_table_job()
    source = A.source(spark, root)
    export_tables(spark, job, source, staging)
    targets = {
        e.address: FileTable.create_empty(
            spark,
            f"{staging.root}/_target/{A.TABLES[e.address]}",
            e.key,
            source.read(*e.address).schema,
            buckets=suggest_buckets(spark, source.tables[e.address]),
        )
        for e in job.tables
    }
    import_tables(spark, job, staging, lambda e: targets[e.address])
    return arrival_report(
        {A.TABLES[addr]: (source.read(*addr), t.read(), t.key) for addr, t in targets.items()}
    )
