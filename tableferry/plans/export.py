"""Export phase: read source tables, narrow them, stage them as runs.

For each entry of a job, in order: read the whole table, register it under
the entry's view, keep the rows its filter selects (and the columns it
names), and stage them as one new run, snapshot or shared, Parquet or CSV.
Each entry is one Spark write action; the filter and column list reach the
scan, so Parquet sources push the predicate down and read only the needed
columns.  The first failing entry stops the job; runs already written stay.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from dataclasses import dataclass
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.filtering import filter_rows, register_view, select_columns
from tableferry.sources import fs
from tableferry.sources.endpoints import SourceEndpoint
from tableferry.sources.staging import StagedDataset, StagedRun, StagingArea, normalize_format
from tableferry.spec import TableEntry, TransferJob

log = logging.getLogger(__name__)

PROGRESS_DIR = "_jobs"


class EntryFailed(RuntimeError):
    """An entry of a job failed; later entries were not run."""


@dataclass(frozen=True)
class EntryResult:
    position: int
    table_name: str
    rows_staged: int
    run: StagedRun
    skipped: bool = False


def entry_dataset(job: TransferJob, entry: TableEntry, staging: StagingArea) -> StagedDataset:
    """Where an entry stages its rows: its snapshot id, or the table's
    shared location."""
    if job.shared_storage:
        return staging.shared(entry.keyspace, entry.table)
    return staging.snapshot(entry.id or f"{entry.keyspace}.{entry.table}")


def narrowed(spark: SparkSession, entry: TableEntry, source: SourceEndpoint) -> DataFrame:
    """The entry's rows: whole table, registered as its view, then filtered
    and projected."""
    whole = source.read(entry.keyspace, entry.table)
    view = register_view(whole, entry.temp_view) if entry.temp_view else whole
    return select_columns(filter_rows(view, entry.filter), entry.columns)


class ExportProgress:
    """Which entries of one attempt of a job have a complete run.

    Kept under ``<staging root>/_jobs/<job>/<attempt>/``; an entry's record
    is written only after its run is complete.  It holds what the entry asked
    for, so a restarted job skips exactly the finished entries that still ask
    for the same.
    """

    def __init__(self, staging: StagingArea, job_name: str, attempt: str):
        self.spark = staging.spark
        self.job_name = job_name
        self.attempt = attempt
        self.path = fs.join(staging.root, PROGRESS_DIR, job_name, attempt)

    def stamp(self, position: int, request: dict) -> dict:
        """What a run written for ``position`` of this attempt carries in its
        manifest, so the run itself tells a restart that it is done."""
        return {"job": self.job_name, "attempt": self.attempt, "position": position, "request": request}

    @classmethod
    def start(cls, staging: StagingArea, job_name: str, description: dict | None = None) -> "ExportProgress":
        """A new attempt, recorded before its first write so a restart finds
        it even if it stopped before finishing any entry."""
        attempt = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        progress = cls(staging, job_name, attempt)
        fs.write_text(staging.spark, fs.join(progress.path, "attempt.json"), json.dumps(description or {"job": job_name}))
        return progress

    @classmethod
    def unfinished(cls, staging: StagingArea, job_name: str) -> "ExportProgress | None":
        """The last attempt, if it stopped before its end."""
        attempts = [s.name for s in fs.list_dir(staging.spark, fs.join(staging.root, PROGRESS_DIR, job_name)) if s.is_dir]
        last = cls(staging, job_name, sorted(attempts)[-1]) if attempts else None
        return None if last is None or fs.exists(staging.spark, fs.join(last.path, "finished.json")) else last

    def finish(self) -> None:
        fs.write_text(self.spark, fs.join(self.path, "finished.json"), json.dumps({"job": self.job_name}))

    def finished_run(self, dataset: StagedDataset, position: int, request: dict) -> StagedRun | None:
        """The complete run that answers this request: recorded, or stamped by
        an attempt that stopped before it could record it."""
        recorded = {r["run_id"] for r in self.done() if r["position"] == position and r["request"] == request}
        stamp = self.stamp(position, request)
        runs = [r for r in dataset.complete_runs() if r.run_id in recorded or r.written_by == stamp]
        return runs[-1] if runs else None

    def done(self) -> list[dict]:
        return [
            json.loads(fs.read_text(self.spark, st.path))
            for st in fs.list_dir(self.spark, self.path)
            if st.name.startswith("entry-") and st.name.endswith(".json")
        ]

    def record(self, position: int, request: dict, run: StagedRun) -> None:
        rec = {
            "position": position,
            "request": request,
            "dataset": run.dataset,
            "run_id": run.run_id,
            "rows": run.rows,
        }
        path = fs.join(self.path, f"entry-{position:05d}-{run.run_id}.json")
        if not fs.exists(self.spark, path):
            fs.write_text(self.spark, path, json.dumps(rec))


def _request(entry: TableEntry, dataset: StagedDataset, file_format: str) -> dict:
    """What decides the content of an entry's run."""
    return {
        "table": list(entry.address),
        "filter": entry.filter,
        "columns": list(entry.columns) if entry.columns else None,
        "format": normalize_format(file_format),
        "dataset": dataset.path,
    }


def export_tables(
    spark: SparkSession,
    job: TransferJob,
    source: SourceEndpoint,
    staging: StagingArea,
    resume: bool = False,
) -> list[EntryResult]:
    """Run the export phase of ``job``.

    The whole spec is validated and every filter analysed before the first
    write.  With ``resume`` the latest attempt of the job continues if it was
    stopped: entries it finished are not exported again as long as they ask for
    the same rows, columns, format and place, and a run it left incomplete is
    never read.  An attempt that reached its end isn't resumed; the job runs
    anew.  Views registered by the job are dropped when it ends.
    """
    job.validate()
    log.info("export %s", json.dumps(job.describe()))
    planned: list[DataFrame] = []
    results: list[EntryResult] = []
    position, entry = 0, None
    try:
        for position, entry in enumerate(job.tables, start=1):
            planned.append(narrowed(spark, entry, source))
        progress = ExportProgress.unfinished(staging, job.name) if resume else None
        progress = progress or ExportProgress.start(staging, job.name, job.describe())
        for position, (entry, rows) in enumerate(zip(job.tables, planned), start=1):
            dataset = entry_dataset(job, entry, staging)
            file_format = entry.file_format or job.file_format or "parquet"
            request = _request(entry, dataset, file_format)
            run = done = progress.finished_run(dataset, position, request) if resume else None
            if run is None:
                run = dataset.write_run(rows, file_format, written_by=progress.stamp(position, request))
                if job.shared_storage:
                    dataset.remove_replaced(run)
            progress.record(position, request, run)
            results.append(EntryResult(position, entry.table, int(run.rows or 0), run, skipped=done is not None))
        progress.finish()
    except Exception as exc:
        name = entry.name if entry else "none"
        raise EntryFailed(f"entry {position} ({name}) of job {job.name!r} failed: {exc}") from exc
    finally:
        for view in {e.temp_view for e in job.tables if e.temp_view}:
            spark.catalog.dropTempView(view)
    return results


def results_frame(spark: SparkSession, results: Sequence[EntryResult]) -> DataFrame:
    """The job report: position, table_name and rows_staged per entry."""
    return spark.createDataFrame(
        [(r.position, r.table_name, r.rows_staged) for r in results],
        "position int, table_name string, rows_staged bigint",
    )


def export_slices(
    spark: SparkSession,
    df: DataFrame,
    slices: Mapping[str, str],
    staging: StagingArea,
    dataset_id: str,
    file_format: str = "parquet",
    resume: bool = False,
    table: str | None = None,
) -> dict[str, StagedRun]:
    """Stage a table in slices, each its own dataset ``<id>.<slice>``.

    ``slices`` maps names to Spark SQL predicates; they should be disjoint
    and cover the table, including a slice for null values (see
    :func:`tableferry.operators.slicing.slice_coverage`).  Slices never
    replace each other, and each is complete only when whole.  Each slice
    is its own write, so a failure costs one slice: with ``resume`` a stopped
    export continues and keeps the slices it finished of the same ``table``
    (its address, such as ``storage.path_map``) with the same predicate and
    format.  An export that reached its end isn't resumed but runs anew.
    """
    if resume and not table:
        raise ValueError("resuming slices needs the table's address, to keep none of another table")
    job_name = f"slices-{dataset_id}"
    progress = ExportProgress.unfinished(staging, job_name) if resume else None
    progress = progress or ExportProgress.start(staging, job_name)
    parts = {name: filter_rows(df, predicate) for name, predicate in slices.items()}
    out = {}
    for position, (name, rows) in enumerate(parts.items(), start=1):
        dataset = staging.snapshot(f"{dataset_id}.{name}")
        request = {"table": table, "slice": name, "filter": slices[name], "format": normalize_format(file_format)}
        run = progress.finished_run(dataset, position, request) if resume else None
        out[name] = run or dataset.write_run(rows, file_format, written_by=progress.stamp(position, request))
        progress.record(position, request, out[name])
    progress.finish()
    return out


def read_slices(staging: StagingArea, dataset_id: str, names: Sequence[str], label: str = "slice") -> DataFrame:
    """The latest complete run of each slice, labelled with its slice name."""
    parts = [staging.snapshot(f"{dataset_id}.{n}").read_latest().withColumn(label, F.lit(n)) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_after(df: DataFrame, column: str, staged: DataFrame) -> DataFrame:
    """Rows of ``df`` strictly newer than the newest ``column`` value already
    staged; a null value never passes.

    The high-water mark is a scalar subquery, compared plainly so that the
    scan skips row groups below it.  With nothing staged yet, every non-null
    row passes.
    """
    newest = F.col(f"`{column}`")
    marks = staged.where(newest.isNotNull())
    if marks.isEmpty():
        return df.where(newest.isNotNull())
    return df.where(newest > marks.select(F.max(newest)).scalar())
