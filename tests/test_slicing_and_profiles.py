"""Slice planning, coverage, distinct-key estimates and run profiles."""

import pytest
from pyspark.sql import functions as F

from tableferry.operators.profiling import estimate_distinct_keys
from tableferry.operators.slicing import label_slices, plan_slices, slice_coverage, slice_predicates
from tableferry.plans import artifact_tables as A


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1", "odd"])
def test_planned_slices_are_balanced_and_exact(spark, data_root, sample):
    pm = spark.read.parquet(f"{data_root}/{sample}/path_map.parquet")
    plan = sorted(plan_slices(pm, "creation", 8).collect(), key=lambda r: r.slice)
    assert [r.slice for r in plan] == list(range(9))
    assert plan[0].lower is None and plan[0].upper is None
    assert plan[1].lower is None and plan[8].upper is None
    for a, b in zip(plan[1:], plan[2:]):
        assert a.upper == b.lower
    n = pm.where("creation IS NOT NULL").count()
    assert plan[0].rows == pm.where("creation IS NULL").count()
    for r in plan[1:]:
        assert 0.10 * n <= r.rows <= 0.15 * n
        cond = F.col("creation").isNotNull()
        if r.lower is not None:
            cond &= F.col("creation") >= F.lit(r.lower)
        if r.upper is not None:
            cond &= F.col("creation") < F.lit(r.upper)
        assert pm.where(cond).count() == r.rows


def test_slice_predicates_partition_the_table(spark, sf001):
    pm = spark.read.parquet(f"{sf001}/path_map.parquet")
    preds = slice_predicates("creation", [None, "2024-01-01 00:00:00", "2024-07-01 00:00:00", None])
    preds.append("creation IS NULL")
    assert slice_coverage(pm, preds, ["filename"]).count() == 0
    labelled = label_slices(pm, dict(zip("abcd", preds)))
    assert labelled.where("slice IS NULL").count() == 0
    # overlapping and gapped slices are reported
    bad = slice_coverage(pm, ["creation <= '2024-07-01'", "creation >= '2024-07-01'"], ["creation"])
    assert bad.where("matches = 0").count() == pm.where("creation IS NULL").count()


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1", "odd"])
def test_distinct_key_estimates_within_two_percent(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    staged = spark.read.parquet(f"{folder}/staged_path_map.parquet").where("run_complete")
    staged = staged.where(" AND ".join(f"{k} IS NOT NULL" for k in A.PATH_MAP_KEY))
    inputs = {
        "path_map": spark.read.parquet(f"{folder}/path_map.parquet"),
        "target_path_map": spark.read.parquet(f"{folder}/target_path_map.parquet"),
        "staged_path_map": staged,
    }
    est = {r.source: r.estimate for r in estimate_distinct_keys(inputs, A.PATH_MAP_KEY).collect()}
    for name, df in inputs.items():
        exact = df.select(*A.PATH_MAP_KEY).distinct().count()
        assert abs(est[name] - exact) <= 0.02 * exact, (name, est[name], exact)


def test_empty_input_still_reported(spark, sf0001):
    pm = spark.read.parquet(f"{sf0001}/path_map.parquet")
    est = {r.source: r.estimate for r in estimate_distinct_keys({"all": pm, "none": pm.limit(0)}, A.PATH_MAP_KEY).collect()}
    assert est["none"] == 0.0 and est["all"] > 0


def test_planned_slices_export_every_row_once(spark, sf001):
    from tableferry.operators.slicing import planned_predicates
    from tableferry.plans.export import export_slices, read_slices
    from tableferry.session import new_work_dir
    from tableferry.sources.staging import StagingArea

    pm = spark.read.parquet(f"{sf001}/path_map.parquet")
    plan = plan_slices(pm, "creation", 8)
    preds = planned_predicates(plan, "creation")
    assert slice_coverage(pm, preds, ["filename"]).count() == 0
    area = StagingArea(spark, new_work_dir(spark, "t-planned"))
    runs = export_slices(spark, pm, preds, area, "pm")
    counts = {r.slice: r.rows for r in plan.collect()}
    assert {name: run.rows for name, run in runs.items()} == {f"slice_{n}": c for n, c in counts.items()}
    assert read_slices(area, "pm", list(preds)).drop("slice").exceptAll(pm).count() == 0


def test_planned_predicates_hold_in_any_session_time_zone(spark, sf001):
    from tableferry.operators.slicing import planned_predicates

    pm = spark.read.parquet(f"{sf001}/path_map.parquet")
    plan = plan_slices(pm, "creation", 8)
    counts = {f"slice_{r.slice}": r.rows for r in plan.collect()}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        preds = planned_predicates(plan, "creation")
        got = {name: pm.where(p).count() for name, p in preds.items()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == counts
