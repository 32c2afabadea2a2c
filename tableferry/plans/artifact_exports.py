"""Export-side jobs over the artifact store's tables.

Each function takes the session and the source root and returns a
DataFrame.  Filters are Spark SQL text, the way transfer jobs state them,
with timestamp literals read in UTC.  Where a job's result can be stated in
plain SQL, the statement sits next to it (``*_SQL``, over tables named as
the datasets) and the tests compare the two.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace
from typing import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.compare import changed_rows
from tableferry.operators.filtering import filter_rows, preview, register_view, select_columns
from tableferry.operators.slicing import plan_slices, slice_coverage
from tableferry.plans import artifact_tables as A
from tableferry.plans.dry_run import dry_run
from tableferry.plans.export import export_slices, export_tables, read_slices, results_frame, rows_after
from tableferry.plans.validate import validate_jobs
from tableferry.sources import fs
from tableferry.sources.staging import StagingArea
from tableferry.spec import TableEntry, TransferJob


@contextmanager
def views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register views for building filters; they are dropped afterwards.

    Filters are resolved when the DataFrame is built, so a DataFrame made
    inside the block keeps working after its views are gone, and views
    never leak into later jobs of the session.
    """
    for name, df in tables.items():
        register_view(df, name)
    try:
        yield
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)


# -- reading and narrowing ----------------------------------------------------

SCAN_PATH_MAP_SQL = "SELECT * FROM path_map"


def scan_path_map(spark: SparkSession, root: str) -> DataFrame:
    """Every row and column of the source path map, as stored."""
    A.start(spark)
    return A.source(spark, root).read(*A.ADDRESS["path_map"])


HOSTED_STORES_FILTER = "filesystem IN (SELECT store_key FROM stores WHERE store_type = 'hosted' AND disabled = false)"
HOSTED_STORE_PATHS_SQL = """
SELECT * FROM path_map
WHERE filesystem IN (SELECT store_key FROM store_registry WHERE store_type = 'hosted' AND disabled = false)
"""


def hosted_store_paths(spark: SparkSession, root: str) -> DataFrame:
    """Path map rows of enabled hosted stores, through a filter on the store
    registry's view ``stores`` (a semi join; the registry is small and is
    broadcast by size)."""
    A.start(spark)
    src = A.source(spark, root)
    with views(spark, {"stores": src.read(*A.ADDRESS["store_registry"])}):
        return filter_rows(src.read(*A.ADDRESS["path_map"]), HOSTED_STORES_FILTER)


UNREGISTERED_FILTER = "filesystem NOT IN (SELECT store_key FROM stores)"
UNREGISTERED_STORE_PATHS_SQL = """
SELECT * FROM path_map WHERE filesystem NOT IN (SELECT store_key FROM store_registry)
"""


def unregistered_store_paths(spark: SparkSession, root: str) -> DataFrame:
    """Path map rows of stores the registry does not know (retired stores,
    keys differing only by case or white space).

    ``NOT IN`` plans as a null-aware anti join; the registry does not grow
    with the data, so its side is broadcast.
    """
    A.start(spark)
    src = A.source(spark, root)
    with views(spark, {"stores": src.read(*A.ADDRESS["store_registry"])}):
        return filter_rows(src.read(*A.ADDRESS["path_map"]), UNREGISTERED_FILTER)


PUBLIC_GROUP = "maven:group:all-public"
GROUP_MEMBERS_FILTER = f"filesystem IN (SELECT explode(members) FROM stores WHERE store_key = '{PUBLIC_GROUP}')"
GROUP_MEMBER_PATHS_SQL = f"""
SELECT * FROM path_map
WHERE filesystem IN (SELECT unnest(members) FROM store_registry WHERE store_key = '{PUBLIC_GROUP}')
"""


def group_member_paths(spark: SparkSession, root: str) -> DataFrame:
    """Path map rows of the stores one group serves, as listed in its
    members (not expanded further)."""
    A.start(spark)
    src = A.source(spark, root)
    with views(spark, {"stores": src.read(*A.ADDRESS["store_registry"])}):
        return filter_rows(src.read(*A.ADDRESS["path_map"]), GROUP_MEMBERS_FILTER)


RECORDS_AFTER_FILTER = "recorded_at > '2024-06-01'"
RECORDS_AFTER_SQL = """
SELECT * FROM tracking_records WHERE recorded_at > TIMESTAMPTZ '2024-06-01 00:00:00+00'
"""


def records_after_june(spark: SparkSession, root: str) -> DataFrame:
    """Tracking records recorded after 2024-06-01 00:00 UTC; the predicate
    reaches the Parquet scan."""
    A.start(spark)
    return filter_rows(A.source(spark, root).read(*A.ADDRESS["tracking_records"]), RECORDS_AFTER_FILTER)


PATH_MAP_SIZES_SQL = "SELECT filesystem, parent_path, filename, size FROM path_map"


def path_map_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Only the key and size of every path map row; the scan reads only
    those four columns."""
    A.start(spark)
    return select_columns(A.source(spark, root).read(*A.ADDRESS["path_map"]), A.PATH_MAP_KEY + ("size",))


PREVIEW_PATH_MAP_SQL = "SELECT * FROM path_map ORDER BY filesystem, parent_path, filename LIMIT 10"


def preview_path_map(spark: SparkSession, root: str) -> DataFrame:
    """The first ten path map rows in key order (code point order of the
    text), as a top-k."""
    A.start(spark)
    return preview(A.source(spark, root).read(*A.ADDRESS["path_map"]), 10, A.PATH_MAP_KEY)


# -- planning and checking slices ---------------------------------------------


def plan_creation_slices(spark: SparkSession, root: str) -> DataFrame:
    """Eight half-open creation ranges of about equal size plus a slice for
    null creation, with the exact row count of each."""
    A.start(spark)
    return plan_slices(A.source(spark, root).read(*A.ADDRESS["path_map"]), "creation", 8)


COVERAGE_SLICES = {
    "s1": "creation < '2024-01-01'",
    "s2": "creation >= '2024-01-01' AND creation < '2024-07-01'",
    "s3": "creation > '2024-07-01'",
}
SLICE_COVERAGE_SQL = """
SELECT filesystem, parent_path, filename, creation, matches FROM (
  SELECT *,
    (coalesce(creation < TIMESTAMPTZ '2024-01-01 00:00:00+00', false)::int
     + coalesce(creation >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND creation < TIMESTAMPTZ '2024-07-01 00:00:00+00', false)::int
     + coalesce(creation > TIMESTAMPTZ '2024-07-01 00:00:00+00', false)::int) AS matches
  FROM path_map)
WHERE matches <> 1
"""


def check_slice_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Path map rows that a set of creation slices misses or takes twice
    (here: null creation and rows exactly at 2024-07-01 00:00 UTC)."""
    A.start(spark)
    pm = A.source(spark, root).read(*A.ADDRESS["path_map"])
    return slice_coverage(pm, COVERAGE_SLICES, A.PATH_MAP_KEY + ("creation",))


EXPORT_CUTOFF = "2024-09-01"
LATE_RECORDS_SQL = """
SELECT record_id, tracking_key, store_key, accessed_at, recorded_at FROM tracking_records
WHERE accessed_at < TIMESTAMPTZ '2024-09-01 00:00:00+00' AND recorded_at >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
"""


def late_tracking_records(spark: SparkSession, root: str) -> DataFrame:
    """Tracking records an export sliced on access time missed: accessed
    before the export instant but recorded at or after it."""
    A.start(spark)
    tr = A.source(spark, root).read(*A.ADDRESS["tracking_records"])
    return tr.where(f"accessed_at < '{EXPORT_CUTOFF}' AND recorded_at >= '{EXPORT_CUTOFF}'").select(
        "record_id", "tracking_key", "store_key", "accessed_at", "recorded_at"
    )


# -- job specs -----------------------------------------------------------------

VALIDATE_JOBS_SQL = r"""
WITH e AS (
  SELECT job_id, coalesce(shared_storage, false) AS shared_storage,
    CASE WHEN file_format IS NULL THEN 'parquet'
         WHEN lower(file_format) IN ('csv', 'parquet') THEN lower(file_format) END AS file_format,
    u.pos::INT AS position, u.t AS t
  FROM transfer_jobs, LATERAL (SELECT unnest(tables) AS t, generate_subscripts(tables, 1) AS pos) u
), r AS (
  SELECT job_id, position, t.keyspace AS keyspace, t."table" AS table_name, file_format, shared_storage,
    CASE WHEN t.output_consistency_level IS NULL OR t.output_consistency_level = '' THEN 'QUORUM'
         ELSE upper(t.output_consistency_level) END AS consistency,
    CASE WHEN t.output_batch_size_rows IS NULL OR t.output_batch_size_rows = '' THEN 2000
         WHEN regexp_full_match(t.output_batch_size_rows, '[0-9]+') AND try_cast(t.output_batch_size_rows AS INT) > 0
         THEN try_cast(t.output_batch_size_rows AS INT) END AS batch_rows,
    CASE WHEN t.output_batch_size_bytes IS NULL OR t.output_batch_size_bytes = '' THEN 10485760
         WHEN regexp_full_match(t.output_batch_size_bytes, '[0-9]+') AND try_cast(t.output_batch_size_bytes AS BIGINT) > 0
         THEN try_cast(t.output_batch_size_bytes AS BIGINT) END AS batch_bytes,
    CASE WHEN t.output_concurrent_writes IS NULL OR t.output_concurrent_writes = '' THEN 50
         WHEN regexp_full_match(t.output_concurrent_writes, '[0-9]+') AND try_cast(t.output_concurrent_writes AS INT) > 0
         THEN try_cast(t.output_concurrent_writes AS INT) END AS concurrent_writes,
    CASE WHEN t."filter" IS NULL OR regexp_full_match(t."filter", '[ \t\n\x0B\f\r]*') THEN NULL ELSE t."filter" END AS "filter",
    t.temp_view IS NULL AS no_view,
    count(*) OVER (PARTITION BY job_id, t.keyspace, t."table") AS same_place
  FROM e
), p AS (
  SELECT *, list_sort(list_distinct(list_filter([
      CASE WHEN file_format IS NULL THEN 'format' END,
      CASE WHEN consistency NOT IN ('ANY','ONE','TWO','THREE','QUORUM','ALL','LOCAL_QUORUM','EACH_QUORUM','LOCAL_ONE') THEN 'consistency' END,
      CASE WHEN batch_rows IS NULL OR batch_bytes IS NULL OR concurrent_writes IS NULL THEN 'tuning' END,
      CASE WHEN no_view THEN 'view' END,
      CASE WHEN shared_storage AND same_place > 1 THEN 'destination' END], lambda x: x IS NOT NULL))) AS problems
  FROM r
)
SELECT job_id, position, keyspace, table_name, file_format, shared_storage, consistency, batch_rows,
       batch_bytes, concurrent_writes, "filter", problems, len(problems) = 0 AS valid
FROM p
"""


def validate_submitted_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Resolved settings and problems of every table entry of every
    submitted job; secrets are never read."""
    A.start(spark)
    return validate_jobs(A.table(spark, root, "transfer_jobs"))


def dry_run_submitted_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Rows each entry of each submitted job would export, writing nothing."""
    A.start(spark)
    return dry_run(spark, A.table(spark, root, "transfer_jobs"), A.source(spark, root))


# -- export jobs ---------------------------------------------------------------


def three_table_job(name: str = "export-three-tables") -> TransferJob:
    """The export of the registry, the hosted stores' paths and the recent
    tracking records as Parquet snapshots."""
    return TransferJob(
        name=name,
        tables=(
            TableEntry("registry", "stores", temp_view="stores", id="store_registry"),
            TableEntry(
                "storage",
                "path_map",
                temp_view="path_map",
                filter="filesystem IN (SELECT store_key FROM stores WHERE store_type = 'hosted')",
                id="path_map",
            ),
            TableEntry("tracking", "records", temp_view="records", filter=RECORDS_AFTER_FILTER, id="tracking_records"),
        ),
        shared_storage=False,
        file_format="parquet",
    )


EXPORT_THREE_TABLES_SQL = """
SELECT 1 AS position, 'store_registry' AS table_name, count(*)::BIGINT AS rows_staged FROM store_registry
UNION ALL
SELECT 2, 'path_map', count(*)::BIGINT FROM path_map
WHERE filesystem IN (SELECT store_key FROM store_registry WHERE store_type = 'hosted')
UNION ALL
SELECT 3, 'tracking_records', count(*)::BIGINT FROM tracking_records
WHERE recorded_at > TIMESTAMPTZ '2024-06-01 00:00:00+00'
"""


def run_export_job(spark: SparkSession, root: str, job: TransferJob, staging: StagingArea, resume: bool = False) -> DataFrame:
    """Run an export job over the source root; report rows staged per entry
    under the source tables' dataset names."""
    results = export_tables(spark, job, A.source(spark, root), staging, resume=resume)
    renamed = [
        replace(r, table_name=A.TABLES.get(job.tables[r.position - 1].address, r.table_name)) for r in results
    ]
    return results_frame(spark, renamed)


def export_three_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stage the registry, the hosted stores' paths and the recent tracking
    records as new Parquet snapshot runs, in job order."""
    A.start(spark)
    return run_export_job(spark, root, three_table_job(), A.staging_area(spark, "export"))


CREATION_SLICES = {
    "before_2024": "creation < '2024-01-01'",
    "h1_2024": "creation >= '2024-01-01' AND creation < '2024-07-01'",
    "h2_2024": "creation >= '2024-07-01'",
    "no_creation": "creation IS NULL",
}
CREATION_SLICES_SQL = """
SELECT filesystem, parent_path, filename,
  CASE WHEN creation IS NULL THEN 'no_creation'
       WHEN creation < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 'before_2024'
       WHEN creation < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'h1_2024'
       ELSE 'h2_2024' END AS slice
FROM path_map
"""


def stage_creation_slices(spark: SparkSession, root: str) -> DataFrame:
    """Stage the path map as four disjoint creation slices, one dataset each
    (null creation has its own), and read back which slice holds each row."""
    A.start(spark)
    staging = A.staging_area(spark, "slices")
    pm = A.source(spark, root).read(*A.ADDRESS["path_map"])
    export_slices(spark, pm, CREATION_SLICES, staging, "path_map", table="storage.path_map")
    return read_slices(staging, "path_map", list(CREATION_SLICES)).select(*A.PATH_MAP_KEY, "slice")


MIGRATE_FILTER = "creation > '2023-08-08'"
MIGRATE_RECENT_SQL = "SELECT * FROM path_map WHERE creation > TIMESTAMPTZ '2023-08-08 00:00:00+00'"


def migrate_recent_paths(spark: SparkSession, root: str) -> DataFrame:
    """Move path map rows created after 2023-08-08 to an empty target through
    shared Parquet staging; return the target afterwards."""
    from tableferry.plans.load import import_tables
    from tableferry.sinks.targets import FileTable, suggest_buckets

    A.start(spark)
    staging = A.staging_area(spark, "migrate")
    job = TransferJob(
        name="migrate-recent-paths",
        tables=(TableEntry("storage", "path_map", temp_view="path_map", filter=MIGRATE_FILTER, id="path_map"),),
        shared_storage=True,
        file_format="parquet",
    )
    source = A.source(spark, root)
    export_tables(spark, job, source, staging)
    target = FileTable.create_empty(
        spark,
        staging.root + "/_target/path_map",
        A.PATH_MAP_KEY,
        source.read(*A.ADDRESS["path_map"]).schema,
        buckets=suggest_buckets(spark, source.tables[A.ADDRESS["path_map"]]),
    )
    import_tables(spark, job, staging, lambda entry: target)
    return target.read()


MOVED_CONTENT_SQL = """
SELECT file_id, list_sort(list(DISTINCT filesystem || ':' || parent_path || filename)) AS paths
FROM path_map
WHERE creation > TIMESTAMPTZ '2023-08-08 00:00:00+00' AND file_id IS NOT NULL
GROUP BY file_id
"""


def rebuild_content_index(spark: SparkSession, root: str) -> DataFrame:
    """Replace the target's index from content to paths by one that names
    exactly the path map rows created after 2023-08-08, the ones that
    ``migrate_recent_paths`` moves.

    An index row lists all paths of its content; equal paths are reduced in
    each input partition before the shuffle.
    """
    from tableferry.sinks.targets import FileTable, suggest_buckets

    A.start(spark)
    earlier = fs.join(root, "reverse_map.parquet")
    index = FileTable.adopt(
        spark,
        A.staging_area(spark, "content-index").root + "/_target/reverse_map",
        A.KEYS["reverse_map"],
        earlier,
        buckets=suggest_buckets(spark, earlier),
    )
    moved = filter_rows(A.source(spark, root).read(*A.ADDRESS["path_map"]), MIGRATE_FILTER)
    path = F.concat("filesystem", F.lit(":"), "parent_path", "filename")
    index.replace(
        moved.where(F.col("file_id").isNotNull())
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_set(path)).alias("paths"), F.current_timestamp().alias("updated"))
    )
    return index.read()


CATCH_UP_SQL = """
SELECT * FROM path_map
WHERE creation > (SELECT max(creation) FROM staged_path_map WHERE run_complete)
"""


def catch_up_export(spark: SparkSession, root: str) -> DataFrame:
    """Stage, as one new complete run, the path map rows created after the
    newest creation held by complete staged runs; return that run."""
    A.start(spark)
    staging = A.staging_area(spark, "catch-up")
    rows = rows_after(A.source(spark, root).read(*A.ADDRESS["path_map"]), "creation", A.complete_staged(spark, root))
    staging.write_snapshot(rows, "path_map")
    return staging.read_snapshot("path_map")


def dev_copy_job(name: str = "export-dev-copy") -> TransferJob:
    """A consistent development copy: enabled hosted stores, their 2024
    paths and the tracking records of those paths.  Each filter reads the
    earlier entries' views, which hold whole tables, so it restates their
    conditions."""
    stores = "store_type = 'hosted' AND disabled = false"
    paths = f"filesystem IN (SELECT store_key FROM stores WHERE {stores}) AND creation >= '2024-01-01'"
    records = f"(store_key, path) IN (SELECT filesystem, concat(parent_path, filename) FROM paths WHERE {paths})"
    return TransferJob(
        name=name,
        tables=(
            TableEntry("registry", "stores", temp_view="stores", filter=stores, id="store_registry"),
            TableEntry("storage", "path_map", temp_view="paths", filter=paths, id="path_map"),
            TableEntry("tracking", "records", temp_view="records", filter=records, id="tracking_records"),
        ),
        shared_storage=False,
        file_format="parquet",
    )


DEV_COPY_SQL = """
WITH s AS (SELECT * FROM store_registry WHERE store_type = 'hosted' AND disabled = false),
p AS (SELECT * FROM path_map WHERE filesystem IN (SELECT store_key FROM s)
      AND creation >= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
r AS (SELECT * FROM tracking_records t
      WHERE EXISTS (SELECT 1 FROM p WHERE p.filesystem = t.store_key AND p.parent_path || p.filename = t.path))
SELECT 'store_registry' AS table_name, (SELECT count(*) FROM s)::BIGINT AS rows_staged
UNION ALL SELECT 'path_map', (SELECT count(*) FROM p)::BIGINT
UNION ALL SELECT 'tracking_records', (SELECT count(*) FROM r)::BIGINT
"""


def export_dev_copy(spark: SparkSession, root: str) -> DataFrame:
    """Stage a consistent development subset as one job; report rows per table."""
    A.start(spark)
    report = run_export_job(spark, root, dev_copy_job(), A.staging_area(spark, "dev-copy"))
    return report.select("table_name", "rows_staged")


FINAL_SYNC_SQL = """
SELECT s.* FROM path_map s
WHERE NOT EXISTS (
  SELECT 1 FROM target_path_map t
  WHERE t.filesystem = s.filesystem AND t.parent_path = s.parent_path AND t.filename = s.filename
    AND t.creation IS NOT DISTINCT FROM s.creation AND t.size IS NOT DISTINCT FROM s.size
    AND t.file_id IS NOT DISTINCT FROM s.file_id AND t.file_storage IS NOT DISTINCT FROM s.file_storage
    AND t.checksum IS NOT DISTINCT FROM s.checksum)
"""


def final_sync_delta(spark: SparkSession, root: str) -> DataFrame:
    """Source rows the target lacks or holds with other values, staged for
    loading; returns the staged rows."""
    A.start(spark)
    staging = A.staging_area(spark, "delta")
    delta = changed_rows(
        A.source(spark, root).read(*A.ADDRESS["path_map"]),
        A.table(spark, root, "target_path_map"),
        A.PATH_MAP_KEY,
        A.PATH_MAP_VALUES,
    )
    staging.write_snapshot(delta, "path_map_delta")
    return staging.read_snapshot("path_map_delta")
