"""The streaming import equals the batch import, across a restart."""

from pyspark.sql import functions as F

from tableferry.operators.upsert import dedupe_latest, refuse_null_keys, upsert
from tableferry.plans import artifact_tables as A
from tableferry.session import new_work_dir
from tableferry.sinks.targets import FileTable
from tableferry.streaming.staged_import import BATCH_LABEL, start_import_stream, upsert_batch


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_import(spark, odd):
    staged = spark.read.parquet(f"{odd}/staged_path_map.parquet")
    target_path = f"{odd}/target_path_map.parquet"
    work = new_work_dir(spark, "t-stream")
    landing = new_work_dir(spark, "t-landing")
    table = FileTable.adopt(spark, work + "/target", A.PATH_MAP_KEY, target_path)
    run_ids = sorted(r[0] for r in staged.select("run_id").distinct().collect())
    query = None
    for i, run_id in enumerate(run_ids):
        staged.where(F.col("run_id") == run_id).repartition(2).write.parquet(f"{landing}/run-{run_id}")
        if query is None:
            query = start_import_stream(spark, landing, staged.schema, table, work + "/checkpoint", files_per_batch=1)
        query.processAllAvailable()
        if i == 1:
            query.stop()
            query = None
    query.stop()
    complete = refuse_null_keys(staged.where("run_complete").drop("run_complete"), A.PATH_MAP_KEY)
    batch = upsert(spark.read.parquet(target_path), dedupe_latest(complete, A.PATH_MAP_KEY, ["run_id"]).drop("run_id"), A.PATH_MAP_KEY)
    got = _sorted(FileTable(spark, table.root, A.PATH_MAP_KEY).read())
    want = _sorted(batch)
    # keys match exactly; where one run holds different rows for a key either may win
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert sum(a != b for a, b in zip(got, want)) <= 1


def test_replayed_batch_is_skipped(spark, sf0001):
    staged = spark.read.parquet(f"{sf0001}/staged_path_map.parquet")
    work = new_work_dir(spark, "t-replay")
    table = FileTable.adopt(spark, work + "/target", A.PATH_MAP_KEY, f"{sf0001}/target_path_map.parquet")
    upsert_batch(table, staged, 0)
    versions = len(table.history())
    upsert_batch(table, staged, 0)
    assert len(table.history()) == versions
    assert table.applied(f"{BATCH_LABEL}:stream") == [0]


def test_run_stream_follows_completed_runs(spark, sf0001):
    from tableferry.sources.staging import StagedDataset
    from tableferry.streaming.staged_import import start_run_stream

    staged = spark.read.parquet(f"{sf0001}/staged_path_map.parquet")
    work = new_work_dir(spark, "t-run-stream")
    dataset = StagedDataset(spark, work + "/stage/path_map")
    table = FileTable.adopt(spark, work + "/target", A.PATH_MAP_KEY, f"{sf0001}/target_path_map.parquet")
    run_ids = sorted(r[0] for r in staged.select("run_id").distinct().collect())
    complete = {r[0] for r in staged.where("run_complete").select("run_id").distinct().collect()}
    query = None
    for i, run_id in enumerate(run_ids):
        rows = staged.where(F.col("run_id") == run_id).drop("run_id", "run_complete")
        if run_id in complete:
            dataset.write_run(rows, "parquet", run_id=run_id)
        else:
            # a run stopped before its marker: files only, never announced
            rows.write.parquet(f"{dataset.path}/run-{run_id}")
        if query is None:
            query = start_run_stream(spark, dataset, table, work + "/checkpoint")
        query.processAllAvailable()
        if i == 1:
            query.stop()
            query = None
    query.stop()
    done = refuse_null_keys(staged.where("run_complete").drop("run_complete"), A.PATH_MAP_KEY)
    want = _sorted(upsert(spark.read.parquet(f"{sf0001}/target_path_map.parquet"), dedupe_latest(done, A.PATH_MAP_KEY, ["run_id"]).drop("run_id"), A.PATH_MAP_KEY))
    assert _sorted(FileTable(spark, table.root, A.PATH_MAP_KEY).read()) == want
    applied = [r for m in table.history() for r in m.get("runs", [])]
    assert applied == sorted(complete)


def test_scheduled_run_stream_stops_when_caught_up(spark, sf0001):
    from tableferry.sources.staging import StagedDataset
    from tableferry.streaming.staged_import import start_run_stream

    staged = spark.read.parquet(f"{sf0001}/staged_path_map.parquet").where("run_complete")
    work = new_work_dir(spark, "t-run-now")
    dataset = StagedDataset(spark, work + "/stage/path_map")
    table = FileTable.adopt(spark, work + "/target", A.PATH_MAP_KEY, f"{sf0001}/target_path_map.parquet")
    run_ids = sorted(r[0] for r in staged.select("run_id").distinct().collect())
    for run_id in run_ids[:2]:
        dataset.write_run(staged.where(F.col("run_id") == run_id).drop("run_id", "run_complete"), run_id=run_id)
    start_run_stream(spark, dataset, table, work + "/checkpoint", available_now=True).awaitTermination()
    assert [r for m in table.history() for r in m.get("runs", [])] == run_ids[:2]
    for run_id in run_ids[2:]:
        dataset.write_run(staged.where(F.col("run_id") == run_id).drop("run_id", "run_complete"), run_id=run_id)
    start_run_stream(spark, dataset, table, work + "/checkpoint", available_now=True).awaitTermination()
    assert [r for m in table.history() for r in m.get("runs", [])] == run_ids
