"""Dry run of export jobs: how many rows each entry's filter would stage.

Each entry registers its whole table under its view (visible to later
entries of the same job only, a later entry with the same name replacing
it) and counts the rows its filter keeps.  Nothing is written.

The bookkeeping runs on Spark.  A job's entries sit in one row of the job
table, so everything an entry depends on is computed inside that row with
higher-order functions over its ``tables`` list, without grouping: the
entry's table, its filter text, and the earlier views the text can name
(a view counts when its name occurs in the text, ignoring case -- a safe
over-approximation).  Only the distinct questions -- (table, views, filter)
-- are brought to the Spark driver, where each filter is analysed (bad
filters are told apart there) and counted; simple and IN-subquery filters
over the same table and views share one counting scan, NOT IN filters get
their own so each plans as a null-aware anti join.  The answers are joined
back to the entries, and entries after a job's first error become
``not_run``.  Work on the driver grows with the variety of filters, not with
the number of jobs.
"""

from __future__ import annotations

import logging
import re
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry.sources.endpoints import SourceEndpoint, TableNotFound

NO_TABLE = "no_table"
NO_VIEW = "no_view"
BAD_FILTER = "bad_filter"
NOT_RUN = "not_run"

_BLANK = "^[ \\t\\n\\x0B\\f\\r]*$"
_NOT_IN = re.compile(r"\bNOT\s+IN\s*\(\s*SELECT\b", re.IGNORECASE)

QUESTION_SCHEMA = (
    "keyspace string, table string, view string, view_missing boolean, "
    "env array<struct<name:string,keyspace:string,table:string>>, filter string"
)


@dataclass(frozen=True)
class DryRunEntry:
    job_id: int
    position: int
    keyspace: str | None
    table: str | None
    temp_view: str | None
    filter: str | None


def _resolved(text):
    """A blank filter means none."""
    return F.when(text.isNull() | text.rlike(_BLANK), F.lit(None).cast("string")).otherwise(text)


def _named(view, text):
    """Whether the filter text can name the view: the name occurs in it."""
    return view.isNotNull() & text.isNotNull() & (F.instr(F.lower(text), F.lower(view)) > 0)


def _env(tables, entry, i):
    """Earlier views of the job (the latest entry per name) that the
    entry's filter can name, other than its own view, sorted."""
    text = _resolved(entry["filter"])

    def keep(e, j):
        later = F.slice(tables, j + 2, F.greatest(i - j - 1, F.lit(0)))
        replaced = F.exists(later, lambda x: F.lower(x["temp_view"]) == F.lower(e["temp_view"]))
        own = F.coalesce(F.lower(e["temp_view"]) == F.lower(entry["temp_view"]), F.lit(False))
        return _named(e["temp_view"], text) & ~replaced & ~own

    chosen = F.filter(F.slice(tables, 1, i), keep)
    return F.array_sort(
        F.transform(
            chosen,
            lambda e: F.struct(
                F.lower(e["temp_view"]).alias("name"), e["keyspace"].alias("keyspace"), e["table"].alias("table")
            ),
        )
    )


def entry_questions(jobs: DataFrame) -> DataFrame:
    """One row per table entry: ``job_id, position`` and the question its
    count answers: table, own view (when the filter names it), whether the
    view is missing, the earlier views the filter can name and the filter
    text (blank means none).  Computed within each job's row."""
    tables = F.col("tables")
    per_entry = F.transform(
        tables,
        lambda e, i: F.struct((i + 1).alias("position"), e.alias("t"), _env(tables, e, i).alias("env")),
    )
    flat = jobs.select("job_id", F.explode(per_entry).alias("e")).select("job_id", "e.*")
    t = F.col("t")
    text = _resolved(t["filter"])
    return flat.select(
        "job_id",
        F.col("position").cast("int").alias("position"),
        t["keyspace"].alias("keyspace"),
        t["table"].alias("table"),
        F.when(_named(t["temp_view"], text), t["temp_view"]).alias("view"),
        t["temp_view"].isNull().alias("view_missing"),
        "env",
        text.alias("filter"),
    )


class _Counter:
    """Answers questions on the Spark driver, each distinct one once."""

    def __init__(self, spark: SparkSession, source: SourceEndpoint):
        self.spark = spark
        self.source = source
        self.known: dict[tuple, bool] = {}

    def exists(self, addr: tuple) -> bool:
        if addr not in self.known:
            try:
                self.source.read(*addr)
                self.known[addr] = True
            except TableNotFound:
                self.known[addr] = False
        return self.known[addr]

    def _groups(self, questions: list) -> tuple[list, dict]:
        """Settle what needs no data; group the rest by table and views."""
        settled, groups = [], {}
        for q in questions:
            addr = (q.keyspace, q.table)
            if not self.exists(addr):
                settled.append((*_key(q), None, NO_TABLE))
            elif q.view_missing:
                settled.append((*_key(q), None, NO_VIEW))
            elif any(not self.exists((e.keyspace, e.table)) for e in q.env):
                # an earlier entry of the job names no table: this one never runs
                settled.append((*_key(q), None, NOT_RUN))
            else:
                groups.setdefault((addr, q.view, tuple((e.name, e.keyspace, e.table) for e in q.env)), []).append(q)
        return settled, groups

    def check(self, questions: list) -> list[tuple]:
        """Errors found without reading data: unknown tables, missing views,
        filters that do not parse or resolve.  ``error`` is null when the
        filter would run.  Failing filters are expected answers here, so
        PySpark's error log of each one is held back meanwhile."""
        out, groups = self._groups(questions)
        with _quiet(QUERY_ERROR_LOGGER):
            for (addr, view, env), qs in groups.items():
                with self._views(addr, view, env) as base:
                    for q in qs:
                        out.append((*_key(q), None, self._analyse(base, q.filter)))
        return out

    def count(self, questions: list) -> list[tuple]:
        """Row counts of filters that resolve; a filter failing at run time
        gets ``bad_filter``."""
        out, groups = self._groups(questions)
        for (addr, view, env), qs in groups.items():
            with self._views(addr, view, env) as base:
                texts = list(dict.fromkeys(q.filter for q in qs))
                shared = [t for t in texts if t is None or not _NOT_IN.search(t)]
                result = dict(zip(shared, self._count_together(base, shared)))
                for t in texts:
                    if t not in result:
                        result[t] = self._count_one(base, t)
                out += [(*_key(q), *result[q.filter]) for q in qs]
        return out

    @contextmanager
    def _views(self, addr, view, env):
        registered = []
        try:
            for name, ks, tb in env:
                self.source.read(ks, tb).createOrReplaceTempView(name)
                registered.append(name)
            if view is not None:
                self.source.read(*addr).createOrReplaceTempView(view)
                registered.append(view)
                yield self.spark.table(view)
            else:
                yield self.source.read(*addr)
        finally:
            for name in reversed(registered):
                self.spark.catalog.dropTempView(name)

    @staticmethod
    def _analyse(base: DataFrame, text: str | None) -> str | None:
        if text is None:
            return None
        try:
            base.where(text)
            return None
        except Exception:
            return BAD_FILTER

    def _count_together(self, base: DataFrame, texts: list) -> list:
        """Simple and IN-subquery filters in one scan; if that fails at run
        time, each is counted alone so the failing ones are told apart."""
        if not texts:
            return []
        flags = [F.lit(True) if t is None else F.expr(t) for t in texts]
        try:
            row = (
                base.select(*[c.cast("boolean").alias(f"f{i}") for i, c in enumerate(flags)])
                .agg(*[F.count_if(F.col(f"f{i}")).alias(f"c{i}") for i in range(len(flags))])
                .first()
            )
            return [(int(row[f"c{i}"]), None) for i in range(len(flags))]
        except Exception:
            return [(int(base.count()), None) if t is None else self._count_one(base, t) for t in texts]

    @staticmethod
    def _count_one(base: DataFrame, text: str) -> tuple:
        try:
            return int(base.where(text).count()), None
        except Exception:
            return None, BAD_FILTER


# PySpark logs every failed analysis with its stack trace under this name.
QUERY_ERROR_LOGGER = "SQLQueryContextLogger"


@contextmanager
def _quiet(name: str):
    logger = logging.getLogger(name)
    level = logger.level
    logger.setLevel(logging.CRITICAL)
    try:
        yield
    finally:
        logger.setLevel(level)


_KEY_COLS = ["keyspace", "table", "view", "view_missing", "env", "filter"]
_ANSWER_SCHEMA = QUESTION_SCHEMA + ", rows bigint, error string"


def _key(q) -> tuple:
    return (q.keyspace, q.table, q.view, q.view_missing, [tuple(e) for e in q.env], q.filter)


def _answers(spark: SparkSession, answers: list) -> DataFrame:
    return spark.createDataFrame(answers, _ANSWER_SCHEMA)


def _join_answers(entries: DataFrame, answered: DataFrame) -> DataFrame:
    """Each entry with the answer to its question (null if not asked)."""
    cond = [entries[c].eqNullSafe(answered[c]) for c in _KEY_COLS]
    return entries.join(answered, cond, "left").select(
        entries["*"], answered["rows"].alias("rows"), answered["error"].alias("error")
    )


def _stopped() -> "F.Column":
    """Whether an earlier entry of the job failed.  The window spans one
    job, whose entries all came from one row of the job table."""
    first_error = F.min(F.when(F.col("error").isNotNull(), F.col("position"))).over(Window.partitionBy("job_id"))
    return F.col("position") > F.coalesce(first_error, F.lit(2**31 - 1))


def dry_run(spark: SparkSession, jobs: DataFrame, source: SourceEndpoint) -> DataFrame:
    """Rows each entry of each job would export, or why it would fail.

    ``jobs`` has ``job_id`` and ``tables`` (a list of structs with
    keyspace, table, temp_view and filter).  Output: ``job_id, position,
    rows, error`` where error is ``no_table``, ``no_view``, ``bad_filter``
    or, for entries after a failure in the same job, ``not_run``.

    Two passes over the distinct questions: first each is checked without
    reading data (tables, views, parsing and resolving), so Spark can tell
    which entries their jobs reach; then only the reached ones are counted.
    """
    counter = _Counter(spark, source)
    entries = entry_questions(jobs.select("job_id", "tables"))
    questions = entries.select(*_KEY_COLS).dropDuplicates(_KEY_COLS)
    checked = _join_answers(entries, _answers(spark, counter.check(questions.collect())))
    reached = (
        checked.withColumn("_stopped", _stopped())
        .where(~F.col("_stopped") & F.col("error").isNull())
        .select(*_KEY_COLS)
        .dropDuplicates(_KEY_COLS)
    )
    counts = _answers(spark, counter.count(reached.collect()))
    with_counts = _join_answers(checked.select(*entries.columns, F.col("error").alias("static_error")), counts)
    result = with_counts.select(
        "job_id",
        "position",
        "rows",
        F.coalesce(F.col("static_error"), F.col("error")).alias("error"),
    )
    stopped = F.col("_stopped")
    return result.withColumn("_stopped", _stopped()).select(
        "job_id",
        "position",
        F.when(stopped | F.col("error").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col("rows")).alias("rows"),
        F.when(stopped, F.lit(NOT_RUN)).otherwise(F.col("error")).alias("error"),
    )


def jobs_frame(spark: SparkSession, entries: Sequence[DryRunEntry]) -> DataFrame:
    """A job table from entries held in Python (for one job spec)."""
    by_job: dict[int, list] = {}
    for e in sorted(entries, key=lambda e: (e.job_id, e.position)):
        by_job.setdefault(e.job_id, []).append((e.keyspace, e.table, e.temp_view, e.filter))
    return spark.createDataFrame(
        list(by_job.items()),
        "job_id bigint, tables array<struct<keyspace:string,table:string,temp_view:string,filter:string>>",
    )
