"""Tables that changed on both sides, undone loads, links between builds, even dealing: small rows."""

import pytest
from pyspark.sql import functions as F

from tableferry.operators.dealing import deal_evenly
from tableferry.operators.folders import usage_by_folder
from tableferry.operators.masking import masked, masked_path
from tableferry.plans.closure import builds_behind
from tableferry.plans.merge import changes_to_exchange, exchange_changes, last_agreed
from tableferry.plans.undo import undo_load
from tableferry.session import new_work_dir
from tableferry.sinks.targets import FileTable
from tableferry.sources.staging import StagingArea

SCHEMA = "id bigint, v string"


@pytest.fixture
def area(spark):
    return StagingArea(spark, new_work_dir(spark, "two-sided"))


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def _content(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_both_tables_take_over_each_others_changes(spark, area):
    runs = [(1, 1, "x"), (1, 2, "b"), (2, 2, "a"), (2, 2, "a"), (2, 3, "c"), (2, 4, "d"), (2, 5, "e"), (2, 6, None), (2, 7, "g"), (2, None, "n"), (2, 1, "a")]
    agreed = last_agreed(spark.createDataFrame(runs, f"run int, {SCHEMA}"), ["id"], "run")
    assert _content(agreed) == [(1, "a"), (2, "a"), (3, "c"), (4, "d"), (5, "e"), (6, None), (7, "g")]
    # 1 unchanged, 2 changed by old, 3 removed by old, 4 changed by new, 5 both, 6 removed by new, 7 by both; 8 and 9 are new
    old = FileTable.create(spark, f"{area.root}/_old", ["id"], _rows(spark, (1, "a"), (2, None), (4, "d"), (5, "E"), (6, None), (8, "h"), (9, "i")))
    new = FileTable.create(spark, f"{area.root}/_new", ["id"], _rows(spark, (1, "a"), (2, "a"), (3, "c"), (4, "D"), (5, "F"), (9, "i")))
    area.write_snapshot(changes_to_exchange(old.read(), new.read(), agreed, ["id"]), "changes")
    changes = area.read_snapshot("changes")
    want = [
        (2, "to_new", False, None), (3, "to_new", True, None), (4, "to_old", False, "D"),
        (5, "conflict", False, None), (6, "to_old", True, None), (8, "to_new", False, "h"),
    ]
    assert _content(changes) == want
    swapped = {"to_new": "to_old", "to_old": "to_new"}
    assert _content(changes_to_exchange(new.read(), old.read(), agreed, ["id"])) == [(i, swapped.get(a, a), *r) for i, a, *r in want]
    exchange_changes(old, new, changes)
    level = [(1, "a"), (2, None), (4, "D"), (8, "h"), (9, "i")]
    assert _content(old.read().where("id <> 5")) == _content(new.read().where("id <> 5")) == level
    assert (old.read().where("id = 5").first().v, new.read().where("id = 5").first().v) == ("E", "F")


def test_an_undone_load_spares_later_writes(spark, area):
    before = [(1, "a"), (2, "b"), (3, None), (4, "same"), (5, "own")]
    table = FileTable.create(spark, f"{area.root}/_t", ["id"], _rows(spark, *before))
    load = table.load(_rows(spark, (1, None), (2, "B"), (3, "C"), (4, "same"), (6, "F"), (7, "G")))
    undo_load(table, load.version)
    assert _content(table.read()) == before
    load = table.load(_rows(spark, (1, None), (2, "B"), (3, "C"), (4, "same"), (6, "F"), (7, "G")))
    table.load(_rows(spark, (2, "later"), (7, "later"), (8, "later")))
    table.delete(_rows(spark, (3, "")))
    for _ in range(2):
        undo_load(table, load.version)
        assert _content(table.read()) == [(1, "a"), (2, "later"), (4, "same"), (5, "own"), (7, "later"), (8, "later")]


def test_builds_that_use_each_other_are_found_once(spark, area):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "a"), ("c", "d"), ("x", "y"), ("b", None)]
    rows = [(user, "s", f"/{i}", "DOWNLOAD") for i, (user, _) in enumerate(links)] + [(maker, "s", f"/{i}", "UPLOAD") for i, (_, maker) in enumerate(links)]
    rows += [("a", None, "/q", "DOWNLOAD"), ("z", None, "/q", "UPLOAD"), ("a", "s", "/only-downloaded", "DOWNLOAD")]
    records = spark.createDataFrame(rows, "tracking_key string, store_key string, path string, effect string")
    assert _content(builds_behind(records, "a", area)) == [("a", 0), ("b", 1), ("c", 2), ("d", 3)]
    assert _content(builds_behind(records, "missing", StagingArea(spark, new_work_dir(spark, "none")))) == []


def test_dealing_items_without_sizes_and_none_at_all(spark):
    items = spark.range(200).selectExpr("cast(id as string) AS name", "id * 0 AS bytes")
    assert deal_evenly(items, "name", "bytes", 4).groupBy("batch").count().count() == 4
    assert deal_evenly(items.limit(0), "name", "bytes", 4).collect() == []
    one = deal_evenly(spark.createDataFrame([("big", 10**17), ("none", 0)], "name string, bytes bigint"), "name", "bytes", 4).collect()
    assert {r.batch for r in one} <= {1, 4}


def test_folder_sums_of_odd_paths(spark):
    rows = [("s", "//a/", 1, "x"), ("s", "/a/b", 2, "x"), ("s", "none", 4, "y"), ("s", "/", None, None), ("S", "/", -1, None)]
    files = spark.createDataFrame(rows, "store string, folder string, size bigint, content string")
    found = {(r.store, r.folder): (r.files, r.bytes, r.stored_bytes) for r in usage_by_folder(files, "store", "folder", "size", "content").collect()}
    assert found == {("s", "/"): (3, 3, 2), ("s", "//"): (1, 1, 1), ("s", "//a/"): (1, 1, 1), ("s", "/a/"): (1, 2, 2), ("S", "/"): (1, -1, -1)}


def test_masks_depend_on_the_secret_and_the_kind(spark):
    row = spark.createDataFrame([("/a//b a/", "")], "p string, e string").select(
        masked_path(F.col("p"), "one").alias("one"), masked_path(F.col("p"), "two").alias("two"),
        masked(F.lit("a"), "one", "store").alias("store"), masked(F.col("e"), "one", "store").alias("empty"),
    ).first()
    parts = row.one.split("/")
    assert [bool(p) for p in parts] == [False, True, False, True, False]
    assert row.two.split("/")[1] != parts[1] != row.store and parts[1] != parts[3] and row.empty == ""
