"""Import phase: load staged runs into target tables as upserts by key.

Runs apply in increasing run id, so for every key the row of the newest
applied run wins; target rows with other keys stay and nothing is deleted.
Rows with a null key column are refused.  Progress is recorded per target,
dataset and run after each commit.  An import starts with the smallest run
not yet applied, which may have finished after newer ones, and applies every
later run again, so that the newest values stay.
"""

from __future__ import annotations

import hashlib
import json
import logging
from dataclasses import dataclass
from functools import reduce
from typing import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.columns import col
from tableferry.plans.export import EntryFailed, entry_dataset
from tableferry.sinks.targets import LoadResult
from tableferry.sources import fs
from tableferry.sources.staging import StagedDataset, StagingArea, read_plain_runs
from tableferry.spec import TableEntry, TransferJob, WriteTuning

log = logging.getLogger(__name__)


class RunProgress:
    """Runs already applied to one target, as small marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def applied(self) -> list[int]:
        out = []
        for st in fs.list_dir(self.spark, self.path):
            if st.name.startswith("run-") and st.name.endswith(".done"):
                out.append(int(st.name[4:-5]))
        return sorted(out)

    def record(self, run_ids: Sequence[int], result: LoadResult) -> None:
        for r in run_ids:
            marker = fs.join(self.path, f"run-{r}.done")
            if not fs.exists(self.spark, marker):
                fs.write_text(self.spark, marker, json.dumps({"run_id": r, "version": result.version}))


def runs_to_apply(complete: Iterable[int], applied: Iterable[int], new: Iterable[int] | None = None) -> list[int]:
    """The runs an import has to load, in order: those of ``new`` (by default
    all complete ones) that were never applied, and every applied run after
    the smallest of them, whose values would otherwise be lost."""
    complete, applied = set(complete), set(applied)
    missing = (complete if new is None else complete & set(new)) - applied
    return sorted(missing | {r for r in complete & applied if r > min(missing)}) if missing else []


def commits(pending: Sequence[int], size: int, columns: Mapping[int, Sequence[str]]) -> list[list[int]]:
    """Split runs, in order, into those that one commit takes: at most ``size``,
    and all with the same columns.  Merged with others, a run that lacks a column
    would overwrite the target's values there with nulls."""
    batches: list[list[int]] = []
    for run in pending:
        last = batches[-1] if batches else []
        if last and len(last) < size and columns.get(run) == columns.get(last[0]):
            last.append(run)
        else:
            batches.append([run])
    return batches


@dataclass(frozen=True)
class ImportResult:
    table_name: str
    runs: tuple[int, ...]
    loads: tuple[LoadResult, ...]


def import_runs(
    target,
    staged: DataFrame,
    progress: RunProgress | None = None,
    tuning: WriteTuning | None = None,
    run_col: str = "run_id",
    complete_col: str | None = "run_complete",
    runs_per_commit: int | None = None,
    quarantine: StagedDataset | None = None,
    run_ids: Sequence[int] | None = None,
    run_columns: Mapping[int, Sequence[str]] | None = None,
) -> tuple[tuple[int, ...], tuple[LoadResult, ...]]:
    """Apply the complete runs of ``staged`` (rows tagged with their run) to
    ``target`` in increasing run id.

    Runs recorded in ``progress`` are skipped, unless an older run was not
    applied yet (see :func:`runs_to_apply`).  By default all pending runs are merged in one commit (the
    newest run per key wins, exactly as if applied one by one);
    ``runs_per_commit`` commits in smaller steps.  A target that upserts
    natively by appending (``appends_in_order``) gets one run per load.  Only the list of run ids
    comes to the driver, and not even that when the caller already knows
    the runs (``run_ids``, e.g. from a staging listing).  ``run_columns`` names
    the columns that each run was staged with, where these differ: the target
    keeps its values in the columns a run lacks.
    """
    if complete_col is not None:
        staged = staged.where(col(complete_col)).drop(complete_col)
    if run_ids is None:
        run_ids = [r[0] for r in staged.select(col(run_col)).distinct().collect() if r[0] is not None]
    pending = runs_to_apply(map(int, run_ids), progress.applied() if progress is not None else [])
    step = runs_per_commit or max(len(pending), 1)
    if getattr(target, "appends_in_order", False):
        # a database upserting natively keeps the last write: one run per load
        step = 1
    loads = []
    run_columns = run_columns or {}
    for batch in commits(pending, step, run_columns):
        rows = staged.where(col(run_col).isin(batch))
        if batch[0] in run_columns:
            rows = rows.select(col(run_col), *[col(c) for c in run_columns[batch[0]]])
        result = target.load(rows, tuning, order_by=[run_col], quarantine=quarantine, note={"runs": batch})
        if progress is not None:
            progress.record(batch, result)
        log.info("loaded runs %s into %r", batch, target)
        loads.append(result)
    return tuple(pending), tuple(loads)


def import_tables(
    spark: SparkSession,
    job: TransferJob,
    staging: StagingArea,
    target_for: Callable[[TableEntry], object],
    all_runs: bool = True,
    runs_per_commit: int | None = None,
    plain_files: bool = False,
) -> list[ImportResult]:
    """Run the import phase of ``job``: for each entry, in order, load its
    staged dataset into ``target_for(entry)`` with the entry's write tuning.

    Snapshot datasets apply every complete run in run order (or only the
    newest with ``all_runs=False``); a shared location holds one current
    run.  A dataset with no complete run is an error; an empty run loads
    nothing.  Progress lives beside the staged dataset, so running the
    import again resumes it.  The first failing entry stops the rest.

    With ``plain_files`` the folders hold bare CSV or Parquet files in the
    entry's format, without run markers or stored schema, or the run folders
    of earlier exports, which apply in the order of the times in their names;
    columns match the target's by name and take its types.  A folder without
    data files loads nothing, a missing one is an error.
    """
    results = []
    for position, entry in enumerate(job.tables, start=1):
        try:
            tuning = entry.tuning
            if tuning.problems():
                raise ValueError(f"invalid write tuning: {', '.join(tuning.problems())}")
            ds = entry_dataset(job, entry, staging)
            if plain_files:
                target = target_for(entry)
                found = read_plain_runs(
                    spark, ds.path, entry.file_format or job.file_format, target.read().schema, entry.csv_quotes
                )
                results.append(ImportResult(entry.name, (), _load_plain_runs(target, found, tuning) if found else ()))
                continue
            runs = ds.complete_runs()
            if not runs:
                raise FileNotFoundError(f"no complete staged run at {ds.path}")
            if job.shared_storage or not all_runs:
                runs = runs[-1:]
            runs = [r for r in runs if r.rows != 0]
            target = target_for(entry)
            progress = RunProgress(spark, fs.join(ds.path, "_loaded", _target_name(target)))
            if not runs:
                results.append(ImportResult(entry.name, (), ()))
                continue
            staged = ds.read_runs(runs, with_run_id=True)
            applied, loads = import_runs(
                target,
                staged,
                progress,
                tuning,
                complete_col=None,
                runs_per_commit=runs_per_commit,
                run_ids=[r.run_id for r in runs],
                run_columns={r.run_id: ds.schema(r).names for r in runs},
            )
            results.append(ImportResult(entry.name, applied, loads))
        except Exception as exc:
            raise EntryFailed(f"import of entry {position} ({entry.name}) of job {job.name!r} failed: {exc}") from exc
    return results


def _load_plain_runs(target, runs: list[DataFrame], tuning: WriteTuning) -> tuple[LoadResult, ...]:
    """Load runs without ids, oldest first."""
    staged = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [rows.withColumn("run_id", F.lit(number)) for number, rows in enumerate(runs)],
    )
    columns = {number: rows.columns for number, rows in enumerate(runs)}
    return import_runs(target, staged, None, tuning, complete_col=None, run_ids=list(columns), run_columns=columns)[1]


def _target_name(target) -> str:
    """A folder name for one target, database host included.  The whole
    identity is hashed, so that long names cannot collide."""
    identity = getattr(target, "identity", None) or repr(target)
    return f"{type(target).__name__}-{hashlib.sha256(identity.encode()).hexdigest()}"
