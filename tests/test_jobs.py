"""Export and import jobs: validation first, stop at the first failure,
views for later filters, resume, missing and empty datasets."""

import os

import pytest
from pyspark.sql import functions as F

from tableferry.plans import artifact_exports as E
from tableferry.plans import artifact_tables as A
from tableferry.plans.export import EntryFailed, export_tables
from tableferry.plans.load import import_tables
from tableferry.plans.migrate import arrival_check
from tableferry.plans.staged_files import copy_staged, find_datasets, staged_inventory
from tableferry.session import new_work_dir
from tableferry.sinks.targets import FileTable
from tableferry.sources import fs
from tableferry.sources.endpoints import ParquetSource
from tableferry.sources.staging import StagingArea
from tableferry.spec import TableEntry, TransferJob, WriteTuning


def _area(spark, name):
    return StagingArea(spark, new_work_dir(spark, name))


def test_invalid_spec_writes_nothing(spark, sf001):
    area = _area(spark, "t-invalid")
    job = TransferJob(
        "bad",
        (TableEntry("storage", "path_map", "path_map", id="p"), TableEntry("tracking", "records", None, id="r")),
    )
    with pytest.raises(ValueError):
        export_tables(spark, job, A.source(spark, sf001), area)
    assert find_datasets(spark, area.root) == {}


def test_a_bad_filter_stops_the_job_before_anything_is_written(spark, sf001):
    area = _area(spark, "t-stop")
    job = TransferJob(
        "stops",
        (
            TableEntry("registry", "stores", "stores", id="stores"),
            TableEntry("storage", "path_map", "path_map", filter="creation >> '2024'", id="paths"),
            TableEntry("tracking", "records", "records", id="records"),
        ),
    )
    with pytest.raises(EntryFailed, match="entry 2"):
        export_tables(spark, job, A.source(spark, sf001), area)
    assert find_datasets(spark, area.root) == {}
    assert "stores" not in [t.name for t in spark.catalog.listTables()]


def test_later_filters_see_earlier_views(spark, sf001):
    area = _area(spark, "t-views")
    results = export_tables(spark, E.three_table_job("views"), A.source(spark, sf001), area)
    hosted = spark.read.parquet(f"{sf001}/store_registry.parquet").where("store_type = 'hosted'")
    pm = spark.read.parquet(f"{sf001}/path_map.parquet")
    assert results[1].rows_staged == pm.join(hosted, pm.filesystem == hosted.store_key, "left_semi").count()
    assert area.read_snapshot("path_map").schema == pm.schema


def test_snapshot_runs_of_a_job_accumulate(spark, sf001):
    area = _area(spark, "t-twice")
    job = TransferJob("twice", (TableEntry("registry", "stores", "stores", id="stores"),))
    export_tables(spark, job, A.source(spark, sf001), area)
    export_tables(spark, job, A.source(spark, sf001), area)
    assert len(area.snapshot("stores").complete_runs()) == 2
    assert area.read_snapshot("stores").count() == 593


def test_resume_skips_finished_entries(spark, sf001):
    area = _area(spark, "t-resume")
    job = E.three_table_job("resume")

    class Stops(ParquetSource):
        def read(self, keyspace, table):
            df = super().read(keyspace, table)
            if table == "records":
                return df.withColumn("path", F.when(F.lit(True), F.raise_error(F.lit("made-up crash"))).otherwise(F.col("path")))
            return df

    with pytest.raises(EntryFailed):
        export_tables(spark, job, Stops(spark, A.source(spark, sf001).tables), area)
    first_runs = [r.run_id for r in area.snapshot("path_map").complete_runs()]
    results = export_tables(spark, job, A.source(spark, sf001), area, resume=True)
    assert [r.skipped for r in results] == [True, True, False]
    assert [r.run_id for r in area.snapshot("path_map").complete_runs()] == first_runs
    assert results[2].rows_staged == spark.read.parquet(f"{sf001}/tracking_records.parquet").where(E.RECORDS_AFTER_FILTER).count()


def test_import_missing_dataset_is_an_error_and_empty_loads_nothing(spark, sf001):
    area = _area(spark, "t-import")
    src = A.source(spark, sf001)
    job = TransferJob(
        "imp",
        (
            TableEntry("storage", "path_map", "path_map", filter="creation < '1900-01-01'", id="none"),
            TableEntry("tracking", "records", "records", id="missing"),
        ),
    )
    export_tables(spark, TransferJob("imp", job.tables[:1]), src, area)
    target = FileTable.adopt(spark, area.root + "/_t", A.PATH_MAP_KEY, f"{sf001}/target_path_map.parquet")
    with pytest.raises(EntryFailed, match="entry 2"):
        import_tables(spark, job, area, lambda e: target)
    assert len(target.history()) == 1


def test_import_resumes_from_progress(spark, sf001):
    area = _area(spark, "t-import-resume")
    src = A.source(spark, sf001)
    job = TransferJob("inc", (TableEntry("registry", "stores", "stores", id="stores", tuning=WriteTuning()),))
    export_tables(spark, job, src, area)
    target = FileTable.create_empty(spark, area.root + "/_t", ("store_key",), src.read("registry", "stores").schema)
    first = import_tables(spark, job, area, lambda e: target)
    assert len(first[0].runs) == 1
    again = import_tables(spark, job, area, lambda e: target)
    assert again[0].runs == ()
    export_tables(spark, job, src, area)
    third = import_tables(spark, job, area, lambda e: target)
    assert len(third[0].runs) == 1
    report = arrival_check("stores", src.read("registry", "stores"), target.read(), ("store_key",)).first()
    assert (report.source_rows, report.target_rows, report.mismatched) == (593, 593, 0)


def test_copy_and_inventory(spark, sf001):
    volume, bucket = _area(spark, "t-volume"), _area(spark, "t-bucket")
    pm = spark.read.parquet(f"{sf001}/path_map.parquet")
    src_run = volume.write_snapshot(pm, "path_map", "csv")
    before = sorted((s.name, s.length) for s in fs.list_dir(spark, src_run.path))
    copy_staged(volume.snapshot("path_map"), bucket.shared("storage", "path_map"), "parquet")
    after = sorted((s.name, s.length) for s in fs.list_dir(spark, src_run.path))
    assert before == after
    assert bucket.read_shared("storage", "path_map").exceptAll(pm).count() == 0
    inv = {r.dataset: r for r in staged_inventory(spark, bucket.root).collect()}
    assert inv["storage.path_map"].rows == pm.count()
    run_dir = bucket.shared("storage", "path_map").latest_run().path.replace("file:", "")
    data = [f for f in os.listdir(run_dir) if not f.startswith(("_", "."))]
    assert inv["storage.path_map"].files == len(data)
    assert inv["storage.path_map"].bytes == sum(os.path.getsize(os.path.join(run_dir, f)) for f in data)


def test_slices_resume_after_a_failed_slice(spark, sf001):
    from tableferry.plans.export import export_slices, read_slices

    area = _area(spark, "t-slices")
    pm = spark.read.parquet(f"{sf001}/path_map.parquet")
    slices = {"old": "creation < '2024-01-01'", "new": "creation >= '2024-01-01'", "none": "creation IS NULL"}
    broken = dict(slices, new="creation >= '2024-01-01' AND raise_error('made-up failure') IS NULL")
    with pytest.raises(Exception):
        export_slices(spark, pm, broken, area, "pm", table="storage.path_map")
    first = area.snapshot("pm.old").complete_runs()
    runs = export_slices(spark, pm, slices, area, "pm", resume=True, table="storage.path_map")
    assert runs["old"].run_id == first[-1].run_id
    back = read_slices(area, "pm", list(slices))
    assert back.count() == pm.count()
    assert back.drop("slice").exceptAll(pm).count() == 0


def test_copy_all_runs_resumes(spark, sf001):
    from tableferry.plans.staged_files import copy_all_runs

    volume, bucket = _area(spark, "t-copy-src"), _area(spark, "t-copy-dst")
    pm = spark.read.parquet(f"{sf001}/path_map.parquet")
    src = volume.snapshot("path_map")
    src.write_run(pm.where("creation < '2024-01-01'"), "csv")
    src.write_run(pm.where("creation >= '2024-01-01'"), "csv")
    dst = bucket.snapshot("path_map")
    copy_staged(src, dst, "parquet", src.complete_runs()[0])
    copied = copy_all_runs(src, dst)
    assert len(copied) == 1 and copied[0].copied_from["run_id"] == src.complete_runs()[1].run_id
    assert copy_all_runs(src, dst) == []
    assert dst.read_all().exceptAll(src.read_all()).count() == 0
    assert src.read_all().exceptAll(dst.read_all()).count() == 0


def test_resume_recognises_a_run_whose_progress_was_lost(spark, sf001):
    from tableferry.plans.export import ExportProgress, _request

    area = _area(spark, "t-lost-progress")
    job = E.three_table_job("lost")
    src = A.source(spark, sf001)
    # a first attempt that finished entry 1's run but stopped before recording it
    progress = ExportProgress.start(area, job.name)
    entry = job.tables[0]
    dataset = area.snapshot(entry.id)
    stamp = progress.stamp(1, _request(entry, dataset, "parquet"))
    dataset.write_run(src.read(*entry.address), "parquet", written_by=stamp)
    results = export_tables(spark, job, src, area, resume=True)
    assert results[0].skipped
    assert len(area.snapshot(entry.id).complete_runs()) == 1
    assert [r.rows_staged for r in results][0] == 593
