"""Moving and listing staged datasets.

:func:`copy_staged` moves a staged dataset between stores or layouts (a
volume snapshot to a bucket, CSV to Parquet) as a Spark read and write of
the rows, so the copy is re-encoded, gets its own schema file and is marked
complete only when whole; the source run is left as it was.

:func:`staged_inventory` reports data files, bytes and rows per staged
dataset under a root.  File sizes come from a ``binaryFile`` scan that
selects only ``path`` and ``length`` (no file contents are read) and rows
from reading the runs back, all in one lazy plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.sources import fs
from tableferry.sources.staging import ANNOUNCE_SUFFIX, RUN_PREFIX, StagedDataset, StagedRun


def copy_staged(src: StagedDataset, dst: StagedDataset, file_format: str = "parquet", run: StagedRun | None = None) -> StagedRun:
    """Copy one complete run (the newest by default) of ``src`` to ``dst`` in
    ``file_format``, where it becomes the newest run.  It keeps its run id
    unless ``dst`` holds that or a later one."""
    run = run or src.latest_run()
    newest = max((r.run_id for r in dst.complete_runs()), default=-1)
    return _copy_run(src, dst, file_format, run, run.run_id if run.run_id > newest else None)


def _copy_run(src: StagedDataset, dst: StagedDataset, file_format: str, run: StagedRun, run_id: int | None) -> StagedRun:
    origin = {"dataset": src.path, "run_id": run.run_id}
    return dst.write_run(src.read_runs([run]), file_format, run_id=run_id, copied_from=origin)


def copy_all_runs(src: StagedDataset, dst: StagedDataset, file_format: str = "parquet") -> list[StagedRun]:
    """Copy every complete run of ``src`` that ``dst`` does not hold yet.
    Copies keep the run ids, so a run that finished late keeps its place.

    Each copy records the run it came from; running the copy again (after
    a stop, or once new runs exist) copies only what is missing, and a copy
    stopped midway is never read as complete.
    """
    done = {
        r.copied_from["run_id"]
        for r in dst.complete_runs()
        if r.copied_from and r.copied_from.get("dataset") == src.path
    }
    return [_copy_run(src, dst, file_format, r, r.run_id) for r in src.complete_runs() if r.run_id not in done]


def find_datasets(spark: SparkSession, root: str) -> dict[str, StagedDataset]:
    """Staged datasets under ``root``, named by their relative path with
    ``/`` written as ``.``; folders starting with ``_`` are skipped."""
    found: dict[str, StagedDataset] = {}

    def walk(path: str, rel: list[str]) -> None:
        children = fs.list_dir(spark, path)
        if any(c.is_dir and c.name.startswith(RUN_PREFIX) for c in children):
            found[".".join(rel)] = StagedDataset(spark, path)
        for c in children:
            if c.is_dir and not c.name.startswith(("_", ".", RUN_PREFIX)) and not c.name.endswith(ANNOUNCE_SUFFIX):
                walk(c.path, rel + [c.name])

    walk(root.rstrip("/"), [])
    return found


def staged_inventory(spark: SparkSession, root: str) -> DataFrame:
    """``dataset, files, bytes, rows`` for each dataset with complete runs.

    Only complete runs count; marker, schema and progress files are not
    data files (Spark's file listing skips names starting with ``_``).
    """
    parts = []
    for name, ds in sorted(find_datasets(spark, root).items()):
        runs = ds.complete_runs()
        if not runs:
            continue
        files = (
            spark.read.format("binaryFile")
            .load([r.path for r in runs])
            .select("length")
            .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
        )
        rows = ds.read_runs(runs).agg(F.count(F.lit(1))).scalar()
        parts.append(
            files.select(
                F.lit(name).alias("dataset"),
                F.col("files").cast("bigint"),
                F.col("bytes").cast("bigint"),
                rows.cast("bigint").alias("rows"),
            )
        )
    if not parts:
        return spark.range(0).selectExpr(
            "CAST(NULL AS STRING) AS dataset", "CAST(NULL AS BIGINT) AS files",
            "CAST(NULL AS BIGINT) AS bytes", "CAST(NULL AS BIGINT) AS rows",
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
