"""Streaming import: upsert staged runs into a target as they arrive.

Two sources: :func:`start_run_stream` follows a staged dataset through the
announcement each completed run writes (the usual case), and
:func:`start_import_stream` follows a landing folder of Parquet files whose
rows carry their run id and completeness.  Either way every micro-batch is
upserted into a :class:`~tableferry.sinks.targets.FileTable` by key, the
newest run in the batch winning per key; rows of incomplete runs are never
applied and rows with a null key column are refused.

Exactly once: every target version records the runs it applied, for each
staged dataset or landing folder, so a batch replayed after a crash or by a
new checkpoint changes nothing and no run is skipped.  A run that arrives
after newer ones is applied together with them, so the newest values stay, as
in the batch import.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableferry.functions.columns import col
from tableferry.plans.load import commits, runs_to_apply
from tableferry.sinks.targets import FileTable
from tableferry.sources import fs
from tableferry.sources.staging import StagedDataset
from tableferry.spec import WriteTuning

BATCH_LABEL = "stream_batches"
RUNS_LABEL = "stream_runs"


def upsert_batch(
    target: FileTable,
    batch: DataFrame,
    batch_id: int,
    tuning: WriteTuning | None = None,
    run_col: str = "run_id",
    complete_col: str | None = "run_complete",
    quarantine: StagedDataset | None = None,
    stream_name: str = "stream",
    read_runs: Callable[[list[int]], DataFrame] | None = None,
) -> None:
    """Apply one micro-batch to ``target`` unless the same stream applied it
    before.  ``read_runs`` reads runs applied earlier again; those newer than
    the batch's oldest one follow it once more."""
    label = f"{BATCH_LABEL}:{stream_name}"
    if batch_id in target.applied(label):
        return
    rows = batch
    if complete_col is not None:
        rows = rows.where(col(complete_col)).drop(complete_col)
    runs = sorted(int(r[0]) for r in rows.select(col(run_col)).distinct().collect() if r[0] is not None)
    runs_label = f"{RUNS_LABEL}:{stream_name}"
    later = sorted({r for r in target.applied(runs_label) if runs and r > runs[0]})
    if later and read_runs is not None:
        rows = rows.unionByName(read_runs(later).drop(*([complete_col] if complete_col else [])))
    note = {label: [batch_id], runs_label: runs}
    target.load(rows, tuning, order_by=[run_col], quarantine=quarantine, note=note)


def start_import_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: FileTable,
    checkpoint: str,
    tuning: WriteTuning | None = None,
    run_col: str = "run_id",
    complete_col: str | None = "run_complete",
    files_per_batch: int | None = None,
    quarantine: StagedDataset | None = None,
) -> StreamingQuery:
    """Start the import stream over ``landing`` (Parquet files, searched
    recursively) into ``target``; the caller stops it or waits on it."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    # batches are numbered per checkpoint, so a new one must not pass for the old
    stream_name = f"{landing}:{_checkpoint_id(spark, checkpoint)}"

    def read_runs(runs: list[int]) -> DataFrame:
        rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        rows = rows.where(col(run_col).isin(runs))
        return rows if complete_col is None else rows.where(col(complete_col))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(target, batch, batch_id, tuning, run_col, complete_col, quarantine, stream_name, read_runs)

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .queryName(f"import_files_{uuid.uuid4().hex[:8]}")
        .start()
    )


def _checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """An id kept in the checkpoint folder: the same after a restart, another
    for a new checkpoint in the same place."""
    path = fs.join(checkpoint, "_import_id")
    if not fs.exists(spark, path):
        fs.write_text(spark, path, uuid.uuid4().hex)
    return fs.read_text(spark, path)


def start_run_stream(
    spark: SparkSession,
    dataset: StagedDataset,
    target: FileTable,
    checkpoint: str,
    tuning: WriteTuning | None = None,
    runs_per_batch: int | None = None,
    quarantine: StagedDataset | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Follow a staged dataset: every run announced as complete is loaded
    into ``target`` in run order, newest run winning per key.

    The stream reads only the small announcement files (a run is announced
    after its marker, so it is never picked up half written); each
    micro-batch then reads the announced runs' files with their stored
    schema and upserts them.  Only the run ids of a batch reach the driver.
    """
    reader = spark.readStream.schema("run_id bigint, format string, rows bigint, finished_at bigint")
    if runs_per_batch:
        reader = reader.option("maxFilesPerTrigger", runs_per_batch)
    announced = reader.json(dataset.announcements)

    def apply(batch: DataFrame, batch_id: int) -> None:
        label = f"{RUNS_LABEL}:{dataset.path}"
        complete = {r.run_id: r for r in dataset.complete_runs()}
        announced_ids = [int(r.run_id) for r in batch.select("run_id").collect()]
        ids = runs_to_apply(complete, target.applied(label), announced_ids)
        for together in commits(ids, len(ids), {i: dataset.schema(complete[i]).names for i in ids}):
            rows = dataset.read_runs([complete[i] for i in together], with_run_id=True)
            note = {label: together, "runs": together}
            target.load(rows, tuning, order_by=["run_id"], quarantine=quarantine, note=note)

    writer = announced.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.queryName(f"import_runs_{uuid.uuid4().hex[:8]}").start()
