"""Command line for transfer jobs and staged datasets.

    python -m tableferry export JOB.yaml --staging ROOT [--source cassandra|parquet:DIR] [--resume]
    python -m tableferry import JOB.yaml --staging ROOT [--target cassandra|file:DIR]
    python -m tableferry dry-run JOB.yaml [--source ...]
    python -m tableferry validate JOB.yaml
    python -m tableferry inventory ROOT
    python -m tableferry copy SRC_DATASET DST_DATASET [--format parquet|csv] [--all-runs]
    python -m tableferry preview DATASET [-n 10] [--order-by col,col]

``parquet:DIR`` reads each table from ``DIR/<keyspace>/<table>``;
``file:DIR`` loads into file tables at ``DIR/<keyspace>/<table>``, which
must exist.  With shared storage in the job, ``--staging`` defaults to the
job's bucket (S3A options are set for that bucket only).  The Spark master
and resources come from ``spark-submit`` or the Spark defaults, as usual.
Output is one JSON object per line; secrets are never printed.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import SparkSession

from tableferry.operators.filtering import preview
from tableferry.plans.dry_run import DryRunEntry, dry_run, jobs_frame
from tableferry.plans.export import export_tables
from tableferry.plans.load import import_tables
from tableferry.plans.staged_files import copy_all_runs, copy_staged, staged_inventory
from tableferry.session import configure_session
from tableferry.sinks.targets import CassandraTable, FileTable
from tableferry.sources.endpoints import CassandraSource, ParquetSource
from tableferry.sources.object_store import configure_object_store
from tableferry.sources.staging import StagedDataset, StagingArea
from tableferry.spec import TransferJob


def _source(spark: SparkSession, job: TransferJob, spec: str):
    if spec == "cassandra":
        return CassandraSource(spark, job.connection)
    if spec.startswith("parquet:"):
        root = spec[len("parquet:"):].rstrip("/")
        return ParquetSource(spark, {e.address: f"{root}/{e.keyspace}/{e.table}" for e in job.tables})
    raise SystemExit(f"unknown source {spec!r}")


def _target(spark: SparkSession, job: TransferJob, spec: str):
    if spec == "cassandra":
        opts = job.connection.connector_options()
        return lambda e: CassandraTable(spark, e.keyspace, e.table, e.key or (), opts)
    if spec.startswith("file:"):
        root = spec[len("file:"):].rstrip("/")

        def target(e):
            if not e.key:
                raise SystemExit(f"entry {e.name} needs a key to load into a file table")
            return FileTable(spark, f"{root}/{e.keyspace}/{e.table}", e.key)

        return target
    raise SystemExit(f"unknown target {spec!r}")


def _load_job(path: str) -> TransferJob:
    with open(path, encoding="utf-8") as fh:
        return TransferJob.from_yaml(fh.read(), name=path.rsplit("/", 1)[-1].rsplit(".", 1)[0])


def _print(obj: dict) -> None:
    print(json.dumps(obj, default=str))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tableferry")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("export", "import", "dry-run", "validate"):
        p = sub.add_parser(name)
        p.add_argument("job", help="YAML job file")
        p.add_argument("--staging", help="staging root URI")
        p.add_argument("--source", default="cassandra")
        p.add_argument("--target", default="cassandra")
        p.add_argument("--resume", action="store_true")
        p.add_argument("--plain-files", action="store_true", help="import bare data files without run markers")
    inv = sub.add_parser("inventory")
    inv.add_argument("root", help="staging root URI")
    cp = sub.add_parser("copy")
    cp.add_argument("source", help="staged dataset folder to copy from (newest complete run)")
    cp.add_argument("destination", help="staged dataset folder to copy to (a new run)")
    cp.add_argument("--format", default="parquet")
    cp.add_argument("--all-runs", action="store_true", help="copy every complete run not copied yet")
    pv = sub.add_parser("preview")
    pv.add_argument("dataset", help="staged dataset folder (newest complete run is shown)")
    pv.add_argument("-n", type=int, default=10)
    pv.add_argument("--order-by", default=None, help="comma-separated columns for a repeatable order")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)

    if args.command == "validate":
        job = _load_job(args.job)
        for pos, (entry, problems) in enumerate(zip(job.tables, job.entry_problems()), start=1):
            _print({"position": pos, "table": entry.name, "problems": problems, "valid": not problems})
        return 0 if not any(job.entry_problems()) else 1

    spark = configure_session(SparkSession.builder.appName(f"tableferry-{args.command}").getOrCreate())
    if args.command == "inventory":
        for r in staged_inventory(spark, args.root).collect():
            _print(r.asDict())
        return 0
    if args.command == "preview":
        order = [c.strip() for c in args.order_by.split(",")] if args.order_by else None
        for r in preview(StagedDataset(spark, args.dataset).read_latest(), args.n, order).collect():
            _print(r.asDict(recursive=True))
        return 0
    if args.command == "copy":
        src, dst = StagedDataset(spark, args.source), StagedDataset(spark, args.destination)
        runs = copy_all_runs(src, dst, args.format) if args.all_runs else [copy_staged(src, dst, args.format)]
        for run in runs:
            _print({"run": run.path, "rows": run.rows, "copied_from": run.copied_from})
        return 0

    job = _load_job(args.job)
    if args.command == "dry-run":
        entries = [
            DryRunEntry(0, i, e.keyspace, e.table, e.temp_view, e.filter) for i, e in enumerate(job.tables, start=1)
        ]
        for r in dry_run(spark, jobs_frame(spark, entries), _source(spark, job, args.source)).orderBy("position").collect():
            _print({"position": r.position, "rows": r.rows, "error": r.error})
        return 0
    root = args.staging
    if root is None and job.shared_storage and job.object_store is not None:
        root = configure_object_store(spark, job.object_store)
    if root is None:
        raise SystemExit("--staging is required")
    staging = StagingArea(spark, root)
    if args.command == "export":
        for r in export_tables(spark, job, _source(spark, job, args.source), staging, resume=args.resume):
            _print({"position": r.position, "table": r.table_name, "rows_staged": r.rows_staged, "run": r.run.path})
    else:
        for r in import_tables(spark, job, staging, _target(spark, job, args.target), plain_files=args.plain_files):
            _print({"table": r.table_name, "runs": list(r.runs)})
    return 0


if __name__ == "__main__":
    sys.exit(main())
