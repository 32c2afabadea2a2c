"""Restarted and repeated transfers lose no run and repeat no finished one."""

import pytest
from pyspark.sql import functions as F

from tableferry.plans.cut_over import level_with_source
from tableferry.plans.export import EntryFailed, export_slices, export_tables
from tableferry.plans.load import import_tables, runs_to_apply
from tableferry.plans.staged_files import copy_all_runs, find_datasets
from tableferry.session import new_work_dir
from tableferry.sinks.targets import FileTable
from tableferry.sources import fs
from tableferry.sources.endpoints import ParquetSource
from tableferry.sources.staging import StagingArea
from tableferry.spec import TableEntry, TransferJob
from tableferry.streaming.staged_import import start_run_stream

SCHEMA = "id bigint, v string"
JOB = TransferJob("late", (TableEntry("ks", "t", "t", id="t", key=("id",)),))


@pytest.fixture
def area(spark):
    return StagingArea(spark, new_work_dir(spark, "restarts"))


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def _content(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_runs_to_apply():
    assert runs_to_apply([1, 2, 3], []) == [1, 2, 3]
    assert runs_to_apply([1, 2, 3], [1, 3]) == [2, 3]
    assert runs_to_apply([1, 2, 3], [1, 2, 3]) == []
    assert runs_to_apply([1, 2, 3, 4], [3], new=[2]) == [2, 3]


def test_a_run_that_finishes_late_is_loaded_into_each_target(spark, area):
    first, second = (
        FileTable.create_empty(spark, f"{area.root}/_{name}", ["id"], _rows(spark, (1, "")).schema) for name in "ab"
    )
    dataset = area.snapshot("t")
    dataset.write_run(_rows(spark, (1, "new"), (2, "new")), run_id=20)
    import_tables(spark, JOB, area, lambda e: first)
    dataset.write_run(_rows(spark, (1, "old"), (3, "old")), run_id=10)
    import_tables(spark, JOB, area, lambda e: first)
    import_tables(spark, JOB, area, lambda e: second)
    want = [(1, "new"), (2, "new"), (3, "old")]
    assert _content(first) == _content(second) == want
    assert import_tables(spark, JOB, area, lambda e: first)[0].runs == ()


def test_streams_of_two_datasets_and_new_checkpoints_lose_nothing(spark, area):
    table = FileTable.create_empty(spark, f"{area.root}/_t", ["id"], _rows(spark, (1, "")).schema)

    def catch_up(name, checkpoint):
        start_run_stream(spark, area.snapshot(name), table, f"{area.root}/_{checkpoint}", available_now=True).awaitTermination()

    area.snapshot("a").write_run(_rows(spark, (1, "a20"), (2, "a20")), run_id=20)
    area.snapshot("b").write_run(_rows(spark, (5, "b")), run_id=5)
    catch_up("a", "one")
    catch_up("b", "two")
    area.snapshot("a").write_run(_rows(spark, (1, "a10"), (3, "a10")), run_id=10)
    catch_up("a", "three")
    assert _content(table) == [(1, "a20"), (2, "a20"), (3, "a10"), (5, "b")]


def _source(spark, area, **tables):
    paths = {}
    for name, rows in tables.items():
        paths["ks", name] = f"{new_work_dir(spark, name)}/data"
        rows.write.parquet(paths["ks", name])
    return ParquetSource(spark, paths)


def _fails(rows):
    return rows.withColumn("v", F.when(F.col("id") > 0, F.raise_error(F.lit("stopped for the test"))))


def test_a_resumed_export_repeats_what_has_changed(spark, area):
    rows = _rows(spark, (1, "x"), (2, "y"))
    source = _source(spark, area, a=rows, b=rows, c=rows.limit(1))

    class Stops(ParquetSource):
        def read(self, keyspace, table):
            df = super().read(keyspace, table)
            return _fails(df) if table == "b" else df

    entries = [TableEntry("ks", "a", "a", id="one"), TableEntry("ks", "b", "b", id="two")]
    with pytest.raises(EntryFailed):
        export_tables(spark, TransferJob("j", tuple(entries)), Stops(spark, source.tables), area)
    entries[0] = TableEntry("ks", "c", "c", id="one")
    results = export_tables(spark, TransferJob("j", tuple(entries)), source, area, resume=True)
    assert [(r.skipped, r.rows_staged) for r in results] == [(False, 1), (False, 2)]
    again = export_tables(spark, TransferJob("j", tuple(entries)), source, area, resume=True)
    assert [r.skipped for r in again] == [False, False]


def test_resumed_slices_follow_their_bounds_and_a_finished_export_runs_anew(spark, area):
    rows = _rows(spark, *((i, "x") for i in range(10)))
    stopping = {"low": "id < 5", "high": "id >= 5 and raise_error('stopped for the test') is null"}
    with pytest.raises(Exception):
        export_slices(spark, rows, stopping, area, "s", table="ks.t")
    runs = export_slices(spark, rows, {"low": "id < 3", "high": "id >= 3"}, area, "s", resume=True, table="ks.t")
    assert {name: run.rows for name, run in runs.items()} == {"low": 3, "high": 7}
    grown = rows.union(rows.withColumn("id", F.col("id") + 10))
    runs = export_slices(spark, grown, {"low": "id < 3", "high": "id >= 3"}, area, "s", resume=True, table="ks.t")
    assert sum(run.rows for run in runs.values()) == 20


def test_resumed_slices_are_those_of_the_same_table(spark, area):
    slices = {"low": "id < 5", "high": "id >= 5"}
    stopping = dict(slices, high="id >= 5 and raise_error('stopped for the test') is null")
    first = _rows(spark, *((i, "first") for i in range(10)))
    with pytest.raises(Exception):
        export_slices(spark, first, stopping, area, "s", table="ks.first")
    with pytest.raises(ValueError, match="address"):
        export_slices(spark, first, slices, area, "s", resume=True)
    with pytest.raises(Exception):
        export_slices(spark, first.withColumn("v", F.lit("second")), stopping, area, "s", resume=True, table="ks.second")
    grown = first.select("id", F.lit("second").alias("v"), F.lit(1).alias("n"))
    runs = export_slices(spark, grown, slices, area, "s", resume=True, table="ks.second")
    both = area.snapshot("s.low").read_runs([runs["low"]]).unionByName(area.snapshot("s.high").read_latest(), True)
    assert {r.v for r in both.collect()} == {"second"}
    # the finished slice was kept although the table gained a column
    assert "n" not in area.snapshot("s.low").schema(runs["low"]).names


def test_a_run_copied_late_keeps_its_place(spark, area):
    source, copy = area.snapshot("from"), area.snapshot("to")
    source.write_run(_rows(spark, (1, "new")), run_id=20)
    copy_all_runs(source, copy)
    source.write_run(_rows(spark, (1, "old")), run_id=10)
    # what a stopped copy leaves behind doesn't stand in the way
    fs.mkdirs(spark, f"{copy.path}/run-10")
    copy_all_runs(source, copy)
    assert [r.run_id for r in copy.complete_runs()] == [10, 20]
    assert copy.read_latest().first().v == "new"
    assert sorted(r.run_id for r in copy.read_all(with_run_id=True).collect()) == [10, 20]


def test_datasets_are_found_at_any_depth(spark, area):
    StagingArea(spark, f"{area.root}/backup/2024/dev").shared("ks", "t").write_run(_rows(spark, (1, "x")))
    assert set(find_datasets(spark, area.root)) == {"backup.2024.dev.ks.t"}


def test_a_shared_write_replaces_the_files_and_a_failed_one_does_not(spark, area):
    area.write_shared(_rows(spark, (1, "old")), "ks", "t")
    with pytest.raises(Exception):
        area.write_shared(_fails(_rows(spark, (1, "x"))), "ks", "t")
    assert area.read_shared("ks", "t").first().v == "old"
    run = area.write_shared(_rows(spark, (1, "new")), "ks", "t")
    assert [r.run_id for r in area.shared("ks", "t").complete_runs()] == [run.run_id]


def test_file_table_is_strict_counts_truly_and_grows(spark, area, monkeypatch):
    schema = spark.createDataFrame([], f"{SCHEMA}, m map<string,int>").schema
    table = FileTable.create_empty(spark, f"{area.root}/_t", ["id"], schema, buckets=1)
    with pytest.raises(ValueError, match="lacks"):
        table.load(_rows(spark, (1, "x")).withColumn("other", F.lit(1)))
    rows = spark.createDataFrame([(1, "x", {"a": 1}), (1, "x", {"a": 2}), (None, "x", None)], schema)
    result = table.load(rows)
    assert (result.loaded_rows, result.refused_rows) == (2, 1)
    assert table.read().first().m == {"a": 2}
    monkeypatch.setattr("tableferry.sinks.targets.buckets_for", lambda spark, size: 4)
    table.load(_rows(spark, *((i, "y") for i in range(50))))
    assert table.current()[1]["buckets"] == 4
    assert table.read().count() == 50 and table.read().where("id = 1").first().m == {"a": 2}


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_plain_folders_load_by_key(spark, area, file_format):
    rows = _rows(spark, (1, "0042"), (2, "NULL"))
    rows.write.option("header", "true").format(file_format).save(f"{area.root}/t")
    table = FileTable.create(spark, f"{area.root}/_t", ["id"], _rows(spark, (2, "old"), (3, "kept")))
    job = TransferJob("plain", JOB.tables, file_format=file_format)
    for _ in range(2):
        import_tables(spark, job, area, lambda e: table, plain_files=True)
        assert _content(table) == [(1, "0042"), (2, "NULL"), (3, "kept")]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_moved_runs_load_oldest_first_and_keep_what_they_lack(spark, area, file_format):
    def write(name, rows):
        rows.write.option("header", "true").format(file_format).save(f"{area.root}/t/{name}")

    write("t_20", _rows(spark, (1, "new"), (2, None)))
    write("t_10", _rows(spark, (1, "old"), (2, "old"), (3, "old")).selectExpr("*", "7 AS n"))
    table = FileTable.create(spark, f"{area.root}/_t", ["id"], _rows(spark, (1, "x"), (4, "kept")).selectExpr("*", "0 AS n"))
    job = TransferJob("moved", JOB.tables, file_format=file_format)
    for _ in range(2):
        import_tables(spark, job, area, lambda e: table, plain_files=True)
        assert _content(table) == [(1, "new", 7), (2, None, 7), (3, "old", 7), (4, "kept", 0)]


def test_catching_up_skips_old_row_groups(spark, area):
    from tableferry.plans.export import rows_after

    path = f"{area.root}/data"
    spark.range(0, 200_000, 1, 1).write.option("parquet.block.size", "65536").parquet(path)
    rows = spark.read.parquet(path)
    newer = rows_after(rows, "id", spark.range(199_990))
    assert newer.count() == 10 + 1 - 1
    assert "isnull" not in newer._jdf.queryExecution().optimizedPlan().toString().replace("isnotnull", "")
    assert rows_after(rows, "id", spark.range(0)).count() == 200_000


@pytest.mark.parametrize("streamed", [False, True])
def test_a_run_without_a_column_keeps_the_targets_values(spark, area, streamed):
    table = FileTable.create(spark, f"{area.root}/_t", ["id"], _rows(spark, (1, "kept"), (2, "kept")).selectExpr("*", "0 AS n"))
    dataset = area.snapshot("t")
    dataset.write_run(_rows(spark, (1, "a")).selectExpr("id", "7 AS n"), run_id=10)
    dataset.write_run(_rows(spark, (3, "b")).selectExpr("*", "8 AS n"), run_id=20)
    if streamed:
        start_run_stream(spark, dataset, table, f"{area.root}/_c", available_now=True).awaitTermination()
    else:
        import_tables(spark, JOB, area, lambda e: table)
    assert _content(table) == [(1, "kept", 7), (2, "kept", 0), (3, "b", 8)]


def test_levelling_deletes_only_what_came_from_the_source(spark, area):
    table = FileTable.create(spark, f"{area.root}/_t", ["id"], _rows(spark, (1, "old"), (2, "removed"), (3, "own")))
    source, transferred = _rows(spark, (1, None), (4, "new")), _rows(spark, (1, ""), (2, ""), (2, ""), (None, ""))
    for _ in range(2):
        level_with_source(table, source, transferred)
        assert _content(table) == [(1, None), (3, "own"), (4, "new")]
