"""Plan shapes: filters reach the scan, columns are pruned, plain exports do
not shuffle, and subquery filters against the small registry broadcast."""

from tableferry.plans import artifact_exports as E


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(E.records_after_june(spark, sf001))
    assert "PushedFilters: [IsNotNull(recorded_at), GreaterThan(recorded_at," in plan
    assert "Exchange" not in plan


def test_column_list_prunes_the_scan(spark, sf001):
    plan = _plan(E.path_map_sizes(spark, sf001))
    assert "ReadSchema: struct<filesystem:string,parent_path:string,filename:string,size:bigint>" in plan
    assert "Exchange" not in plan


def test_whole_table_scan_has_no_shuffle(spark, sf001):
    assert "Exchange" not in _plan(E.scan_path_map(spark, sf001))


def test_registry_subqueries_broadcast(spark, sf001):
    semi = _plan(E.hosted_store_paths(spark, sf001))
    assert "BroadcastHashJoin" in semi and "LeftSemi" in semi
    anti = _plan(E.unregistered_store_paths(spark, sf001))
    assert "BroadcastHashJoin" in anti and "LeftAnti" in anti
    assert "BroadcastNestedLoopJoin" not in anti


def test_preview_is_a_top_k(spark, sf001):
    plan = _plan(E.preview_path_map(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_no_job_plans_nested_loops_products_or_python(spark, sf001):
    from tests.test_artifact_jobs import JOBS

    from tableferry.plans import artifact_exports as E_
    from tableferry.plans import artifact_imports as I_
    from tableferry.plans import artifact_staging as S_

    jobs = [f for f, _ in JOBS] + [E_.plan_creation_slices, E_.dry_run_submitted_jobs, I_.estimate_path_map_keys, S_.staged_tables_inventory]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (job.__name__, bad)
