"""The grouped dry run against a plain one-entry-at-a-time dry run."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tableferry.plans import artifact_tables as A
from tableferry.plans.dry_run import DryRunEntry, dry_run
from tableferry.sources.endpoints import TableNotFound
from tableferry.spec import resolve_filter


def one_at_a_time(spark, entries, source):
    """Each job in turn: register each entry's whole table under its view,
    count its filter, stop the job at the first error."""
    out = {}
    jobs = {}
    for e in sorted(entries, key=lambda e: (e.job_id, e.position)):
        jobs.setdefault(e.job_id, []).append(e)
    for job_id, job in jobs.items():
        registered = []
        stopped = False
        for e in job:
            if stopped:
                out[(job_id, e.position)] = (None, "not_run")
                continue
            try:
                df = source.read(e.keyspace, e.table)
            except TableNotFound:
                out[(job_id, e.position)] = (None, "no_table")
                stopped = True
                continue
            if e.temp_view is None:
                out[(job_id, e.position)] = (None, "no_view")
                stopped = True
                continue
            df.createOrReplaceTempView(e.temp_view)
            registered.append(e.temp_view)
            text = resolve_filter(e.filter)
            try:
                view = spark.table(e.temp_view)
                n = view.count() if text is None else view.where(text).count()
                out[(job_id, e.position)] = (n, None)
            except Exception:
                out[(job_id, e.position)] = (None, "bad_filter")
                stopped = True
        for v in registered:
            spark.catalog.dropTempView(v)
    return out


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
def test_grouped_equals_one_at_a_time(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    jobs = spark.read.parquet(f"{folder}/transfer_jobs.parquet")
    entries = [
        DryRunEntry(j.job_id, i, t.keyspace, t.table, t.temp_view, t.filter)
        for j in jobs.collect()
        for i, t in enumerate(j.tables or [], start=1)
    ]
    source = A.source(spark, folder)
    got = {(r.job_id, r.position): (r.rows, r.error) for r in dry_run(spark, jobs, source).collect()}
    assert got == one_at_a_time(spark, entries, source)
    assert {err for _, err in got.values()} >= {None, "bad_filter", "not_run"}
    assert not spark.catalog.listTables() or all(not t.isTemporary for t in spark.catalog.listTables())


def test_views_replace_and_stay_within_their_job(spark, sf0001):
    from tableferry.plans.dry_run import jobs_frame

    # made-up job specs
    specs = [
        (1, 1, "registry", "stores", "v", None),
        (1, 2, "storage", "path_map", "V", "creation IS NULL"),
        (1, 3, "storage", "path_map", "p", "filesystem IN (SELECT filesystem FROM v)"),
        (2, 1, "storage", "path_map", "p", "filesystem IN (SELECT store_key FROM v)"),
        (3, 1, "registry", "stores", "stores", "store_type = 'hosted'"),
        (3, 2, "storage", "path_map", "path_map", "filesystem NOT IN (SELECT store_key FROM STORES)"),
        (3, 3, "storage", "nothing", "x", None),
        (3, 4, "storage", "path_map", "y", None),
        (4, 1, "storage", "path_map", None, None),
        (4, 2, "storage", "path_map", "z", "   "),
    ]
    entries = [DryRunEntry(*s) for s in specs]
    source = A.source(spark, sf0001)
    got = {(r.job_id, r.position): (r.rows, r.error) for r in dry_run(spark, jobs_frame(spark, entries), source).collect()}
    want = one_at_a_time(spark, entries, source)
    assert got == want
    assert got[(2, 1)] == (None, "bad_filter")
    assert got[(1, 3)][1] is None and got[(1, 3)][0] == spark.read.parquet(f"{sf0001}/path_map.parquet").count()
    assert got[(3, 3)] == (None, "no_table") and got[(3, 4)] == (None, "not_run")
    assert got[(4, 1)] == (None, "no_view") and got[(4, 2)] == (None, "not_run")


_TABLES = [("registry", "stores"), ("storage", "path_map"), ("storage", "gone")]
_VIEWS = ["a", "A", "b", None]
_FILTERS = [
    None,
    "  ",
    "size > 1000",
    "store_type = 'hosted'",
    "creation IS NULL LIMIT 5",
    "filesystem IN (SELECT store_key FROM a)",
    "filesystem NOT IN (SELECT store_key FROM b)",
    "store_key IN (SELECT filesystem FROM A)",
    "a.size > 10",
]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    jobs=st.lists(
        st.lists(st.tuples(st.sampled_from(_TABLES), st.sampled_from(_VIEWS), st.sampled_from(_FILTERS)), min_size=1, max_size=4),
        min_size=1,
        max_size=5,
    )
)
def test_random_jobs_match_one_at_a_time(spark, sf0001, jobs):
    from tableferry.plans.dry_run import jobs_frame

    # made-up job specs
    entries = [
        DryRunEntry(j, p, ks, tb, view, text)
        for j, job in enumerate(jobs, start=1)
        for p, ((ks, tb), view, text) in enumerate(job, start=1)
    ]
    source = A.source(spark, sf0001)
    got = {(r.job_id, r.position): (r.rows, r.error) for r in dry_run(spark, jobs_frame(spark, entries), source).collect()}
    assert got == one_at_a_time(spark, entries, source)
