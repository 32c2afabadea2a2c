"""Every artifact-store job against its plain SQL statement."""

import pytest

from tableferry.plans import artifact_clusters as C
from tableferry.plans import artifact_content as F
from tableferry.plans import artifact_exports as E
from tableferry.plans import artifact_imports as I
from tableferry.plans import artifact_integrity as G
from tableferry.plans import artifact_records as R
from tableferry.plans import artifact_staging as S
from tests.oracle import assert_matches

JOBS = [
    (E.migrate_recent_paths, E.MIGRATE_RECENT_SQL),
    (E.scan_path_map, E.SCAN_PATH_MAP_SQL),
    (E.hosted_store_paths, E.HOSTED_STORE_PATHS_SQL),
    (E.unregistered_store_paths, E.UNREGISTERED_STORE_PATHS_SQL),
    (E.group_member_paths, E.GROUP_MEMBER_PATHS_SQL),
    (E.records_after_june, E.RECORDS_AFTER_SQL),
    (E.path_map_sizes, E.PATH_MAP_SIZES_SQL),
    (E.preview_path_map, E.PREVIEW_PATH_MAP_SQL),
    (E.check_slice_coverage, E.SLICE_COVERAGE_SQL),
    (E.late_tracking_records, E.LATE_RECORDS_SQL),
    (E.validate_submitted_jobs, E.VALIDATE_JOBS_SQL),
    (E.export_three_tables, E.EXPORT_THREE_TABLES_SQL),
    (E.stage_creation_slices, E.CREATION_SLICES_SQL),
    (E.catch_up_export, E.CATCH_UP_SQL),
    (E.export_dev_copy, E.DEV_COPY_SQL),
    (E.final_sync_delta, E.FINAL_SYNC_SQL),
    (I.read_complete_runs, I.ALL_RUNS_SQL),
    (I.read_newest_run, I.LATEST_RUN_SQL),
    (I.summarize_runs, I.RUNS_SUMMARY_SQL),
    (I.newest_row_per_key, I.DEDUPE_SQL),
    (I.quarantine_incomplete_keys, I.QUARANTINE_SQL),
    (I.duplicate_staged_keys, I.DUPLICATE_KEYS_SQL),
    (I.reconcile_path_maps, I.RECONCILE_SQL),
    (I.verify_staging, I.VERIFY_STAGED_SQL),
    (I.import_staged_runs, I.IMPORT_ALL_RUNS_SQL),
    (I.load_one_run, I.LOAD_ONE_RUN_SQL),
    (I.load_one_run_twice, I.LOAD_ONE_RUN_SQL),
    (I.load_partial_columns, I.LOAD_PARTIAL_COLUMNS_SQL),
    (I.cut_over_path_map, I.CUT_OVER_SQL),
    (I.migrate_four_tables, I.MIGRATE_FOUR_TABLES_SQL),
    (S.path_map_csv_snapshots, S.PATH_MAP_SQL),
    (S.records_parquet_snapshots, S.TRACKING_RECORDS_SQL),
    (S.shared_registry_csv, S.HOSTED_STORES_SQL),
    (S.shared_paths_parquet, S.PATHS_FROM_2024_SQL),
    (G.store_volume, G.STORE_VOLUME_SQL),
    (G.dangling_reverse_paths, G.DANGLING_REVERSE_SQL),
    (G.orphan_tracking_records, G.ORPHAN_RECORDS_SQL),
    (C.merge_clusters, C.MERGE_CLUSTERS_SQL),
    (F.folder_usage, F.FOLDER_USAGE_SQL),
    (R.rekey_tracking_records, R.REKEYED_RECORDS_SQL),
    (R.export_build_closure, R.BUILD_CLOSURE_SQL),
]

# Where one run holds different rows for a key, any of them may win; the
# statements break such ties one fixed way, so the odd sample (which has
# such keys) is compared only for jobs without that freedom.
TIE_FREE = {
    f
    for f, _ in JOBS
    if f
    not in (
        I.newest_row_per_key,
        I.verify_staging,
        I.import_staged_runs,
        I.load_one_run,
        I.load_one_run_twice,
        I.load_partial_columns,
    )
}


@pytest.mark.parametrize("job,sql", JOBS, ids=[f.__name__ for f, _ in JOBS])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", [j for j in JOBS if j[0] in TIE_FREE], ids=[f.__name__ for f, _ in JOBS if f in TIE_FREE])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_content_index_names_the_moved_paths(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    index = E.rebuild_content_index(spark, folder)
    assert index.columns == ["file_id", "paths", "updated"]
    assert index.where("updated IS NULL").isEmpty()
    assert_matches(index.drop("updated"), folder, E.MOVED_CONTENT_SQL)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_content_to_copy_is_dealt_evenly(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    plan = F.plan_content_copy(spark, folder)
    assert_matches(plan.drop("batch"), folder, F.CONTENT_TO_COPY_SQL)
    rows = plan.collect()
    sizes = {}
    for r in rows:
        sizes[r.batch] = sizes.get(r.batch, 0) + r.bytes
    assert set(sizes) <= set(range(1, 17))
    assert max(sizes.values()) <= sum(sizes.values()) / 16 + max(r.bytes for r in rows)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_masked_copies_match_as_the_originals_do(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    copy = R.export_masked_copy(spark, folder)
    assert_matches(copy.select("record_id", "path_rows"), folder, R.PATH_ROWS_SQL)
    records = spark.read.parquet(f"{folder}/tracking_records.parquet")
    for column in ("tracking_key", "store_key", "path"):
        pairs = records.select("record_id", column).join(copy.selectExpr("record_id", f"{column} AS masked"), "record_id")
        names = {(r[column], r.masked) for r in pairs.collect()}
        assert len(names) == len({n for n, _ in names}) == len({m for _, m in names})
        assert all(m == n if not n else m != n and m.count("/") == (n.count("/") if column == "path" else 0) for n, m in names)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_queries_without_statement(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    count = {t: spark.read.parquet(f"{folder}/{t}.parquet").count() for t in ("path_map", "tracking_records", "store_registry")}
    inventory = {r.dataset: r for r in S.staged_tables_inventory(spark, folder).collect()}
    assert set(inventory) == set(count)
    for name, r in inventory.items():
        assert r.rows == count[name] and r.files > 0 and r.bytes > 0

    estimates = {r.source: r.estimate for r in I.estimate_path_map_keys(spark, folder).collect()}
    assert set(estimates) == {"path_map", "target_path_map", "staged_path_map"}
    exact = spark.read.parquet(f"{folder}/path_map.parquet").select("filesystem", "parent_path", "filename").distinct().count()
    assert abs(estimates["path_map"] - exact) <= 0.02 * exact

    plan = E.plan_creation_slices(spark, folder).collect()
    assert sorted(r.slice for r in plan) == list(range(9))
    assert sum(r.rows for r in plan) == count["path_map"]

    dry = E.dry_run_submitted_jobs(spark, folder)
    jobs = spark.read.parquet(f"{folder}/transfer_jobs.parquet")
    assert dry.count() == jobs.selectExpr("explode(tables)").count()
