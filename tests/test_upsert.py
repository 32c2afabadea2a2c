"""Upsert by key: brute force comparison and the properties a load must keep."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableferry.operators.upsert import dedupe_latest, split_null_keys, upsert
from tableferry.session import new_work_dir
from tableferry.sinks.targets import FileTable, suggest_buckets
from tableferry.sources.staging import StagedDataset

SCHEMA = "pk string, ck int, v string, n bigint"
KEY = ("pk", "ck")
TARGET = [
    ("a", 1, "kept", 1),
    ("b", 1, "old", 2),
    ("b", 2, "has value", 3),
    ("C", 1, "case differs from c", 4),
    ("d ", 1, "trailing space", 5),
]
# incoming rows: a replacement, a null over a value, a new key, duplicate
# keys (the greater run wins), keys differing by case or white space, and
# rows with a null key column
INCOMING = [
    (1, "b", 1, "new", 20),
    (1, "b", 2, None, None),
    (1, "c", 1, "new lower c", 30),
    (1, "d", 1, "no space", 40),
    (1, "e", 5, "first", 50),
    (2, "e", 5, "second", 51),
    (1, None, 1, "null pk", 60),
    (2, "f", None, "null ck", 61),
]


def brute_force(target, incoming, columns):
    """Apply incoming rows one run at a time, in run order, row by row."""
    table = {(r[0], r[1]): dict(zip(["pk", "ck", "v", "n"], r)) for r in target}
    best = {}
    for run, *row in incoming:
        rec = dict(zip(["pk", "ck", "v", "n"], row))
        if rec["pk"] is None or rec["ck"] is None:
            continue
        key = (rec["pk"], rec["ck"])
        if key not in best or run >= best[key][0]:
            best[key] = (run, rec)
    for key, (_, rec) in best.items():
        old = table.get(key, {"pk": key[0], "ck": key[1], "v": None, "n": None})
        table[key] = {**old, **{c: rec[c] for c in columns}}
    return sorted(tuple(r.values()) for r in table.values())


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def frames(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    i = spark.createDataFrame(INCOMING, "run_id int, " + SCHEMA)
    return t, i


def test_upsert_matches_brute_force(spark, frames):
    t, i = frames
    loadable, quarantine = split_null_keys(i, KEY)
    assert quarantine.count() == 2
    assert sorted(r.null_keys for r in quarantine.collect()) == [["ck"], ["pk"]]
    best = dedupe_latest(loadable, KEY, ["run_id"]).drop("run_id")
    assert _sorted(upsert(t, best, KEY)) == brute_force(TARGET, INCOMING, ["v", "n"])


def test_partial_columns_keep_target_values(spark, frames):
    t, i = frames
    loadable, _ = split_null_keys(i, KEY)
    best = dedupe_latest(loadable.select("run_id", "pk", "ck", "n"), KEY, ["run_id"]).drop("run_id")
    assert _sorted(upsert(t, best, KEY)) == brute_force(TARGET, INCOMING, ["n"])


def test_file_table_load_is_repeatable_and_keeps_other_rows(spark, frames):
    t, i = frames
    root = new_work_dir(spark, "test-upsert")
    table = FileTable.create(spark, root + "/t", KEY, t)
    quarantine = StagedDataset(spark, root + "/quarantine")
    first = table.load(i, order_by=["run_id"], quarantine=quarantine)
    once = _sorted(table.read())
    table.load(i, order_by=["run_id"])
    assert _sorted(table.read()) == once == brute_force(TARGET, INCOMING, ["v", "n"])
    assert first.refused_rows == 2
    assert quarantine.read_latest().count() == 2
    assert ("a", 1, "kept", 1) in once
    assert len({(r[0], r[1]) for r in once}) == len(once)


def test_disjoint_slices_equal_whole_load(spark, frames):
    t, i = frames
    root = new_work_dir(spark, "test-slices")
    whole = FileTable.create(spark, root + "/whole", KEY, t)
    parts = FileTable.create(spark, root + "/parts", KEY, t)
    whole.load(i, order_by=["run_id"])
    parts.load(i.where("pk < 'c'"), order_by=["run_id"])
    parts.load(i.where("NOT (pk < 'c') OR pk IS NULL"), order_by=["run_id"])
    assert _sorted(parts.read()) == _sorted(whole.read())


def test_empty_target_first_load(spark, frames):
    t, i = frames
    root = new_work_dir(spark, "test-empty")
    table = FileTable.create_empty(spark, root + "/t", KEY, t.schema)
    table.load(i, order_by=["run_id"])
    assert _sorted(table.read()) == brute_force([], INCOMING, ["v", "n"])


def test_failed_load_leaves_previous_version(spark, frames):
    t, i = frames
    root = new_work_dir(spark, "test-fail")
    table = FileTable.create(spark, root + "/t", KEY, t)
    before = _sorted(table.read())
    bad = i.withColumn("v", F.when(F.lit(True), F.raise_error(F.lit("made-up failure"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        table.load(bad, order_by=["run_id"])
    assert _sorted(table.read()) == before
    table.load(i, order_by=["run_id"])
    assert _sorted(table.read()) == brute_force(TARGET, INCOMING, ["v", "n"])


def test_upsert_rejects_unknown_columns(spark, frames):
    t, _ = frames
    extra = spark.createDataFrame([("a", 1, "x")], "pk string, ck int, other string")
    with pytest.raises(ValueError):
        upsert(t, extra, KEY)


def test_dedupe_reduces_hot_key_before_shuffle(spark):
    # one key holds most rows; the plan must aggregate partially before the exchange
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("pk"),
        F.lit(1).alias("ck"),
        F.col("id").cast("string").alias("v"),
        F.col("id").alias("n"),
    )
    out = dedupe_latest(df, KEY, ["n"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert out.where("pk = 'hot'").collect()[0].n == 19998
    assert out.count() == 20000 - 6667 + 1


def test_bucketed_table_loads_like_a_plain_one_and_keeps_the_target_in_place(spark, frames):
    t, i = frames
    root = new_work_dir(spark, "test-buckets")
    plain = FileTable.create(spark, root + "/plain", KEY, t)
    bucketed = FileTable.create(spark, root + "/bucketed", KEY, t, buckets=4)
    for table in (plain, bucketed):
        table.load(i, order_by=["run_id"])
        table.load(i.where("run_id = 1"), order_by=["run_id"])
    assert _sorted(bucketed.read()) == _sorted(plain.read())
    reopened = FileTable(spark, root + "/bucketed", KEY)
    assert reopened.history()[-1]["buckets"] == 4
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        merged = upsert(reopened.read(), dedupe_latest(split_null_keys(i, KEY)[0], KEY, ["run_id"]).drop("run_id"), KEY)
        merged.collect()
        plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # one exchange, for the incoming rows; the bucketed version is read in place
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Bucketed: true" in plan


def test_repetitive_rows_get_buckets_by_their_number(spark):
    root = new_work_dir(spark, "test-repetitive")
    rows = spark.range(300_000).select(F.col("id").alias("pk"), F.lit("the same in every row").alias("v"))
    rows.write.parquet(root + "/rows")
    assert suggest_buckets(spark, root + "/rows") == 3
    table = FileTable.create_empty(spark, root + "/table", ["pk"], rows.schema, buckets=1)
    table.load(spark.read.parquet(root + "/rows"))
    assert table.current()[1]["buckets"] == 3 and table.read().count() == 300_000


_KEYS = st.sampled_from(["a", "b", "B", "b ", None])
_ROWS = st.lists(
    st.tuples(st.integers(1, 3), _KEYS, st.one_of(st.none(), st.integers(1, 2)), st.one_of(st.none(), st.text(max_size=3)), st.one_of(st.none(), st.integers(-5, 5))),
    max_size=25,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(incoming=_ROWS, columns=st.sampled_from([("v", "n"), ("n",), ("v",)]))
def test_random_loads_match_brute_force(spark, incoming, columns):
    # the run winning per key must be unique, so give same-run duplicates equal values
    first = {}
    for run, pk, ck, v, n in incoming:
        first.setdefault((run, pk, ck), (v, n))
    rows = [(run, pk, ck, *first[(run, pk, ck)]) for run, pk, ck, _, _ in incoming]
    t = spark.createDataFrame(TARGET, SCHEMA)
    i = spark.createDataFrame(rows, "run_id int, " + SCHEMA).select("run_id", "pk", "ck", *columns)
    loadable, _ = split_null_keys(i, KEY)
    best = dedupe_latest(loadable, KEY, ["run_id"]).drop("run_id")
    assert _sorted(upsert(t, best, KEY)) == brute_force(TARGET, rows, list(columns))
