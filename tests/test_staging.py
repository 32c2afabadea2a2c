"""Staged runs: lossless CSV, write-once runs, markers, shared replacement."""

import datetime as dt
import decimal
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.session import new_work_dir
from tableferry.sources import fs
from tableferry.sources.staging import COMPLETE_MARKER, SCHEMA_FILE, StagingArea, normalize_format, read_plain_runs

STRINGS = StructType(
    [StructField("id", LongType()), StructField("code", StringType()), StructField("v", StringType())]
)
# Strings CSV defaults would damage: leading zeros, padding, the null marker,
# quotes and separators, backslashes, line breaks and non-Latin text.
STRING_ROWS = [
    (1, "007", None),
    (2, "010", ""),
    (3, " 42 ", "  padded  "),
    (4, "x", "\\N"),
    (5, "y", 'a"b,c\\'),
    (6, "z", "line one\nline two"),
    (7, "w", "crlf\r\nend"),
    (8, "u", "日本語 ✓ 😀"),
    (9, "\\", "\\\\N"),
    (10, "NULL", "\\"),
]

ALL_TYPES = StructType(
    [
        StructField("id", LongType()),
        StructField("b", BooleanType()),
        StructField("i8", ByteType()),
        StructField("i16", ShortType()),
        StructField("i32", IntegerType()),
        StructField("f", FloatType()),
        StructField("d", DoubleType()),
        StructField("amount", DecimalType(38, 18)),
        StructField("day", DateType()),
        StructField("ts", TimestampType()),
        StructField("ntz", TimestampNTZType()),
        StructField("bin", BinaryType()),
        StructField("xs", ArrayType(StringType())),
        StructField("m", MapType(StringType(), IntegerType())),
        StructField("s", StructType([StructField("a", IntegerType()), StructField("b", StringType())])),
        StructField("tss", ArrayType(TimestampType())),
    ]
)
ALL_TYPE_ROWS = [
    (
        1, True, 127, 32767, 2147483647, 1.5, 1e308, decimal.Decimal("12345678901234567890.123456789012345678"),
        dt.date(2024, 2, 29), dt.datetime(2024, 6, 1, 0, 0, 0, 123456), dt.datetime(1999, 12, 31, 23, 59, 59, 999999),
        bytes([0, 255, 65]), ["a", None, ""], {"k": 1, "z": None}, (1, "x"), [dt.datetime(2024, 1, 1, 0, 0, 0, 1)],
    ),
    (
        2, False, -128, -32768, -2147483648, float("nan"), float("-inf"), decimal.Decimal("-0.000000000000000001"),
        dt.date(1970, 1, 1), dt.datetime(1970, 1, 1), dt.datetime(2038, 1, 19, 3, 14, 8),
        b"", [], {}, (None, None), [],
    ),
    (3, None, None, None, None, float("inf"), 0.0, None, None, None, None, None, None, None, None, None),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    return a == b


def _rows(df):
    return sorted([r.asDict(recursive=True) for r in df.collect()], key=lambda r: r["id"])


@pytest.fixture()
def area(spark):
    return StagingArea(spark, new_work_dir(spark, "test-staging"))


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_strings_round_trip(spark, area, fmt):
    df = spark.createDataFrame(STRING_ROWS, STRINGS)
    area.write_snapshot(df, "strings", fmt)
    back = area.read_snapshot("strings")
    assert back.schema == df.schema
    assert _rows(back) == _rows(df)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_all_types_round_trip(spark, area, fmt):
    df = spark.createDataFrame(ALL_TYPE_ROWS, ALL_TYPES)
    area.write_snapshot(df, "all_types", fmt)
    back = area.read_snapshot("all_types")
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in df.schema.fields]
    for got, want in zip(_rows(back), _rows(df)):
        for k in want:
            assert _same(got[k], want[k]), (k, got[k], want[k])


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_empty_table_keeps_schema(spark, area, fmt):
    df = spark.createDataFrame([], ALL_TYPES)
    run = area.write_snapshot(df, "empty", fmt)
    assert run.rows == 0
    back = area.read_snapshot("empty")
    assert back.schema.names == df.schema.names
    assert back.count() == 0


def test_runs_accumulate_and_latest_is_read(spark, area):
    a = spark.createDataFrame(STRING_ROWS[:3], STRINGS)
    b = spark.createDataFrame(STRING_ROWS[3:], STRINGS)
    r1 = area.write_snapshot(a, "acc", "parquet")
    r2 = area.write_snapshot(b, "acc", "csv")
    assert r2.run_id > r1.run_id
    assert _rows(area.read_snapshot("acc")) == _rows(b)
    assert _rows(area.read_snapshot("acc", runs=[r1.run_id])) == _rows(a)
    with pytest.raises(FileNotFoundError):
        area.read_snapshot("acc", runs=[r1.run_id + 1])
    both = area.read_snapshot("acc", runs="all", with_run_id=True)
    assert both.count() == len(STRING_ROWS)
    assert {r.run_id for r in both.select("run_id").distinct().collect()} == {r1.run_id, r2.run_id}


def test_existing_run_path_is_an_error(spark, area):
    df = spark.createDataFrame(STRING_ROWS, STRINGS)
    run = area.write_snapshot(df, "once", "parquet")
    with pytest.raises(Exception):
        area.snapshot("once").write_run(df, "parquet", run_id=run.run_id)


def test_marker_written_after_data_and_schema(spark, area):
    df = spark.createDataFrame(STRING_ROWS, STRINGS)
    run = area.write_snapshot(df, "marked", "csv")
    path = run.path.replace("file:", "")
    names = os.listdir(path)
    assert COMPLETE_MARKER in names and SCHEMA_FILE in names
    data = [n for n in names if n.startswith("part-")]
    marker_time = os.stat(os.path.join(path, COMPLETE_MARKER)).st_mtime_ns
    assert all(os.stat(os.path.join(path, n)).st_mtime_ns <= marker_time for n in data + [SCHEMA_FILE])


def test_incomplete_run_is_never_read(spark, area):
    df = spark.createDataFrame(STRING_ROWS, STRINGS)
    good = area.write_snapshot(df.limit(2), "partial", "parquet")
    # a run stopped before its marker: data files only
    stopped = f"{area.snapshot('partial').path}/run-{good.run_id + 1000}"
    df.write.parquet(stopped)
    ds = area.snapshot("partial")
    assert [r.complete for r in ds.runs()] == [True, False]
    assert ds.read_all().count() == 2
    with pytest.raises(ValueError):
        ds.read_runs(ds.runs())


def test_missing_dataset_is_an_error(spark, area):
    with pytest.raises(FileNotFoundError):
        area.read_snapshot("nothing-here")


def test_shared_write_replaces(spark, area):
    first = spark.createDataFrame(STRING_ROWS[:4], STRINGS)
    second = spark.createDataFrame(STRING_ROWS[4:], STRINGS)
    area.write_shared(first, "ks", "tb", "csv")
    area.write_shared(second, "ks", "tb", "parquet")
    assert _rows(area.read_shared("ks", "tb")) == _rows(second)


def test_formats_are_checked():
    assert normalize_format("CSV") == "csv"
    assert normalize_format(None) == "parquet"
    for bad in ("cvs", "json", " parquet "):
        with pytest.raises(ValueError):
            normalize_format(bad)


PLAIN_TEXTS = ["a\nb", None, "", ' say "0042"', '"x" \\N', "27\"", "a,\\", '\\"', '",', "x\\\\"]
DEFAULTS = {"header": "true", "ignoreLeadingWhiteSpace": "false"}


def test_plain_files_are_read_with_the_given_schema(spark):
    root = new_work_dir(spark, "test-plain")
    rows = list(enumerate(PLAIN_TEXTS))
    df = spark.createDataFrame(rows, "id bigint, v string")
    df.write.options(**DEFAULTS, escape='"').csv(f"{root}/doubled")
    df.write.options(**DEFAULTS).csv(f"{root}/backslash")
    df.write.parquet(f"{root}/parquet")
    fs.mkdirs(spark, f"{root}/empty")
    for name, file_format in (("doubled", "csv"), ("backslash", "CSV"), ("parquet", None)):
        (got,) = read_plain_runs(spark, f"{root}/{name}", file_format, df.schema)
        assert sorted(tuple(r) for r in got.collect()) == rows, name
    assert read_plain_runs(spark, f"{root}/empty", "csv", df.schema) == []
    with pytest.raises(FileNotFoundError):
        read_plain_runs(spark, f"{root}/nothing", "csv", df.schema)


@pytest.mark.parametrize("style,escape", [("backslash", "\\"), ("doubled", '"')])
def test_quotes_at_the_end_of_texts_lose_no_rows(spark, style, escape):
    path = f"{new_work_dir(spark, 'test-quotes')}/t"
    rows = [(1, '27"', "x"), (2, '19"', "y"), (3, "plain", None)]
    df = spark.createDataFrame(rows, "id bigint, size string, v string")
    df.coalesce(1).write.options(**DEFAULTS, escape=escape).csv(path)
    for stated in (None, style):
        (got,) = read_plain_runs(spark, path, "csv", df.schema, stated)
        assert sorted(tuple(r) for r in got.collect()) == rows
    other = "doubled" if style == "backslash" else "backslash"
    with pytest.raises(Exception):
        [r.collect() for r in read_plain_runs(spark, path, "csv", df.schema, other)]
    with pytest.raises(ValueError, match="unknown CSV quotes"):
        read_plain_runs(spark, path, "csv", df.schema, "single")


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_moved_run_folders_are_read_in_the_order_of_their_times(spark, file_format):
    root = f"{new_work_dir(spark, 'test-moved')}/t"

    def write(folder, value, mode="errorifexists"):
        df = spark.createDataFrame([(1, value)], "id bigint, v string")
        df.write.mode(mode).options(**DEFAULTS).format(file_format).save(folder)
        return df.schema

    write(f"{root}/t_1000000000000", "newest")
    write(f"{root}/t_999999999999", "older")
    schema = write(root, "files of the folder itself", "append")
    fs.mkdirs(spark, f"{root}/t_5")
    values = [r.first().v for r in read_plain_runs(spark, root, file_format, schema)]
    assert values == ["files of the folder itself", "older", "newest"]
    fs.mkdirs(spark, f"{root}/t_6/_temporary")
    with pytest.raises(ValueError, match="never finished"):
        read_plain_runs(spark, root, file_format, schema)


def test_long_nested_texts_survive_csv(spark, area):
    df = spark.range(1).select(F.array(F.repeat(F.lit("x"), 21_000_000)).alias("texts"))
    area.write_snapshot(df, "long", "csv")
    assert area.read_snapshot("long").select(F.length(F.col("texts")[0])).first()[0] == 21_000_000


def test_maps_with_other_keys_and_single_null_column(spark, area):
    df = spark.createDataFrame(
        [(1, {1: "a", 2: None}, {dt.date(2024, 1, 1): 5}), (2, {}, None), (3, None, {})],
        "id int, m map<int,string>, d map<date,int>",
    )
    area.write_snapshot(df, "maps", "csv")
    assert _rows(area.read_snapshot("maps")) == _rows(df)
    one = spark.createDataFrame([(None,), ("",), ("x",)], "v string")
    area.write_snapshot(one, "one", "csv")
    assert sorted(area.read_snapshot("one").collect(), key=str) == sorted(one.collect(), key=str)


def test_nested_maps_with_other_keys_are_refused_before_writing(spark, area):
    df = spark.createDataFrame([(1, [{1: "a"}])], "id int, xs array<map<int,string>>")
    with pytest.raises(ValueError, match="stage it as Parquet"):
        area.write_snapshot(df, "nested", "csv")
    assert area.snapshot("nested").runs() == []
    area.write_snapshot(df, "nested", "parquet")
    assert _rows(area.read_snapshot("nested")) == _rows(df)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_runs_with_an_added_column_read_together(spark, area, fmt):
    old = spark.createDataFrame([(1, "a")], "id bigint, v string")
    new = spark.createDataFrame([(2, "b", 7)], "id bigint, v string, n int")
    area.write_snapshot(old, "evolving", fmt)
    area.write_snapshot(new, "evolving", fmt)
    both = area.read_snapshot("evolving", runs="all")
    assert sorted(tuple(r) for r in both.collect()) == [(1, "a", None), (2, "b", 7)]
