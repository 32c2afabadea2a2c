"""Staged datasets: write-once runs with a stored schema and a completion marker.

A staged dataset is a folder of runs, one per write::

    <dataset>/run-<epoch millis>/part-*.parquet | part-*.csv
                                 _schema.json   (the table's Spark schema)
                                 _COMPLETE      (manifest, written last)

Two layouts place datasets under a staging root:

* **snapshot** -- ``<root>/<id>/``.  Every export adds a run; runs never
  replace each other, and an import reads the newest complete run, every
  complete run, or chosen runs.
* **shared** -- ``<root>/<keyspace>/<table>/``, one location per table.  A
  write replaces what readers see: they read only the newest complete run.
  A replaced run is removed once the new one is complete, so a failed write
  leaves the previous content readable.  Only runs written by the same
  process are removed; older ones stay, unread, for the operator to clear.

A run without ``_COMPLETE`` was stopped midway and is never read as data.
File names starting with ``_`` are ignored by Spark's file sources, so the
marker and schema files never mix with the rows.
"""

from __future__ import annotations

import json
import re
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tableferry.sources import csv_profile, fs

COMPLETE_MARKER = "_COMPLETE"
# Sibling folder of a dataset where each completed run is announced by a
# small JSON file, for readers that follow a dataset as a stream.
ANNOUNCE_SUFFIX = ".runs"
SCHEMA_FILE = "_schema.json"
RUN_PREFIX = "run-"
FORMATS = ("parquet", "csv")
# Multi-line CSV files cannot be split on read, so each file is capped.
CSV_MAX_RECORDS_PER_FILE = 1_000_000
# A run stopped midway leaves its folder; the same run written again gets a
# further number behind its id.
_RUN_RE = re.compile(r"^run-(\d+)(?:\.\d+)?$")
# Runs that this process wrote, which alone it may remove again.
_WRITTEN_HERE: set[str] = set()


def normalize_format(file_format: str | None) -> str:
    """``csv`` or ``parquet`` in any case; anything else is rejected."""
    if file_format is None:
        return "parquet"
    value = file_format.lower()
    if value not in FORMATS:
        raise ValueError(f"unsupported staging format {file_format!r}; use csv or parquet")
    return value


@dataclass(frozen=True)
class StagedRun:
    """One run of a staged dataset."""

    dataset: str
    run_id: int
    path: str
    complete: bool
    file_format: str | None = None
    rows: int | None = None
    copied_from: dict | None = None
    written_by: dict | None = None
    schema_json: str | None = None


def _now_millis() -> int:
    return int(time.time() * 1000)


class StagedDataset:
    """A folder of runs of one table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __repr__(self) -> str:
        return f"StagedDataset({self.path!r})"

    # listing -----------------------------------------------------------
    def runs(self) -> list[StagedRun]:
        """Every run, complete or not, in increasing run id."""
        out = []
        for st in fs.list_dir(self.spark, self.path):
            m = _RUN_RE.match(st.name)
            if not (st.is_dir and m):
                continue
            marker = fs.join(st.path, COMPLETE_MARKER)
            manifest = None
            if fs.exists(self.spark, marker):
                manifest = json.loads(fs.read_text(self.spark, marker))
            out.append(
                StagedRun(
                    dataset=self.path,
                    run_id=int(m.group(1)),
                    path=st.path,
                    complete=manifest is not None,
                    file_format=(manifest or {}).get("format"),
                    rows=(manifest or {}).get("rows"),
                    copied_from=(manifest or {}).get("copied_from"),
                    written_by=(manifest or {}).get("written_by"),
                    schema_json=json.dumps((manifest or {})["schema"]) if (manifest or {}).get("schema") else None,
                )
            )
        return sorted(out, key=lambda r: r.run_id)

    def complete_runs(self) -> list[StagedRun]:
        return [r for r in self.runs() if r.complete]

    def latest_run(self) -> StagedRun:
        runs = self.complete_runs()
        if not runs:
            raise FileNotFoundError(f"no complete run in staged dataset {self.path}")
        return runs[-1]

    def schema(self, run: StagedRun) -> StructType:
        """The run's stored schema (from its manifest when listed, else its
        schema file)."""
        text = run.schema_json or fs.read_text(self.spark, fs.join(run.path, SCHEMA_FILE))
        return StructType.fromJson(json.loads(text))

    # writing -----------------------------------------------------------
    def _next_run_id(self) -> int:
        runs = self.runs()
        now = _now_millis()
        return max([now] + [r.run_id + 1 for r in runs])

    def write_run(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        run_id: int | None = None,
        copied_from: dict | None = None,
        written_by: dict | None = None,
    ) -> StagedRun:
        """Write ``df`` as a new run; a complete run with its id is an error.

        The row count is observed during the write itself (no second pass),
        the schema is stored next, and the completion marker comes last.
        """
        file_format = normalize_format(file_format)
        run_id = self._next_run_id() if run_id is None else run_id
        earlier = [r for r in self.runs() if r.run_id == run_id]
        if any(r.complete for r in earlier):
            raise FileExistsError(f"run {run_id} of {self.path} is already complete")
        run_path = fs.join(self.path, f"{RUN_PREFIX}{run_id}" + (f".{len(earlier)}" if earlier else ""))
        observed = Observation(f"staged_rows_{run_id}")
        counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        if file_format == "csv":
            (
                csv_profile.encode(counted)
                .write.mode("errorifexists")
                .options(**csv_profile.WRITE_OPTIONS)
                .option("maxRecordsPerFile", CSV_MAX_RECORDS_PER_FILE)
                .csv(run_path)
            )
        else:
            counted.write.mode("errorifexists").parquet(run_path)
        rows = int(observed.get["rows"])
        fs.write_text(self.spark, fs.join(run_path, SCHEMA_FILE), df.schema.json())
        manifest = {
            "run_id": run_id,
            "format": file_format,
            "rows": rows,
            "finished_at": _now_millis(),
            "schema": json.loads(df.schema.json()),
        }
        if copied_from is not None:
            manifest["copied_from"] = copied_from
        if written_by is not None:
            manifest["written_by"] = written_by
        fs.write_text(self.spark, fs.join(run_path, COMPLETE_MARKER), json.dumps(manifest))
        fs.write_text(self.spark, fs.join(self.announcements, f"run-{run_id}.json"), json.dumps(manifest))
        _WRITTEN_HERE.add(run_path)
        return StagedRun(
            self.path, run_id, run_path, True, file_format, rows, copied_from, written_by, json.dumps(manifest["schema"])
        )

    def remove_replaced(self, current: StagedRun) -> None:
        """Remove the runs older than ``current`` that this process wrote."""
        for run in self.runs():
            path = fs.join(self.path, run.path.rsplit("/", 1)[-1])
            if run.run_id < current.run_id and path in _WRITTEN_HERE:
                fs.delete(self.spark, path)
                fs.delete(self.spark, fs.join(self.announcements, f"run-{run.run_id}.json"))
                _WRITTEN_HERE.discard(path)

    @property
    def announcements(self) -> str:
        """Folder with one JSON file per completed run, written after its
        marker; a stream over it sees each run once, only when whole."""
        return self.path + ANNOUNCE_SUFFIX

    # reading -----------------------------------------------------------
    def _read_one_format(self, runs: list[StagedRun], schema: StructType, file_format: str) -> DataFrame:
        paths = [r.path for r in runs]
        if file_format == "csv":
            raw = (
                self.spark.read.schema(csv_profile.encoded_schema(schema))
                .options(**csv_profile.READ_OPTIONS)
                .csv(paths)
            )
            return csv_profile.decode(raw, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_runs(self, runs: list[StagedRun], with_run_id: bool = False) -> DataFrame:
        """Read the given complete runs as one table, repeats kept.

        Runs are grouped by format and stored schema; each group is one
        scan with its own schema (no file footers or CSV text are sampled
        to find it), and groups are combined by column name, so a column
        added between runs reads as null in the older ones.  With
        ``with_run_id`` each row carries the run it came from, taken from
        its file's path.
        """
        if not runs:
            raise FileNotFoundError(f"no complete run to read in {self.path}")
        if any(not r.complete for r in runs):
            raise ValueError("incomplete runs are never read as data")
        groups: dict[tuple[str, str], list[StagedRun]] = {}
        schemas: dict[str, StructType] = {}
        for r in runs:
            schema = self.schema(r)
            text = schema.json()
            schemas[text] = schema
            groups.setdefault((r.file_format or "parquet", text), []).append(r)
        parts = []
        for (file_format, text), group in groups.items():
            schema = schemas[text]
            part = self._read_one_format(group, schema, file_format)
            if with_run_id:
                run_col = F.regexp_extract(F.col("_metadata.file_path"), r"/run-(\d+)(?:\.\d+)?/[^/]*$", 1)
                part = part.select(run_col.cast(LongType()).alias("run_id"), *[F.col(f"`{c}`") for c in schema.names])
            parts.append(part)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def read_latest(self, with_run_id: bool = False) -> DataFrame:
        return self.read_runs([self.latest_run()], with_run_id)

    def read_all(self, with_run_id: bool = False) -> DataFrame:
        return self.read_runs(self.complete_runs(), with_run_id)


class StagingArea:
    """A staging root with the snapshot and shared layouts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __repr__(self) -> str:
        return f"StagingArea({self.root!r})"

    def snapshot(self, dataset_id: str) -> StagedDataset:
        if not dataset_id or "/" in dataset_id:
            raise ValueError(f"bad snapshot id {dataset_id!r}")
        return StagedDataset(self.spark, fs.join(self.root, dataset_id))

    def shared(self, keyspace: str, table: str) -> StagedDataset:
        for part in (keyspace, table):
            if not part or "/" in part:
                raise ValueError(f"bad table address {keyspace!r}.{table!r}")
        return StagedDataset(self.spark, fs.join(self.root, keyspace, table))

    # The four sinks and four sources of the staging area.
    def write_snapshot(self, df: DataFrame, dataset_id: str, file_format: str = "parquet") -> StagedRun:
        return self.snapshot(dataset_id).write_run(df, file_format)

    def read_snapshot(self, dataset_id: str, runs="latest", with_run_id: bool = False) -> DataFrame:
        """Read a snapshot id: its newest complete run (``"latest"``), every
        complete run (``"all"``, repeats kept), or the listed run ids."""
        ds = self.snapshot(dataset_id)
        if runs == "latest":
            return ds.read_latest(with_run_id)
        if runs == "all":
            return ds.read_all(with_run_id)
        if isinstance(runs, (list, tuple, set)):
            wanted = set(int(r) for r in runs)
            chosen = [r for r in ds.complete_runs() if r.run_id in wanted]
            missing = wanted - {r.run_id for r in chosen}
            if missing:
                raise FileNotFoundError(f"no complete run {sorted(missing)} in {ds.path}")
            return ds.read_runs(chosen, with_run_id)
        raise ValueError("runs must be 'latest', 'all' or a list of run ids")

    def write_shared(self, df: DataFrame, keyspace: str, table: str, file_format: str = "parquet") -> StagedRun:
        dataset = self.shared(keyspace, table)
        run = dataset.write_run(df, file_format)
        dataset.remove_replaced(run)
        return run

    def read_shared(self, keyspace: str, table: str) -> DataFrame:
        return self.shared(keyspace, table).read_latest()


# How quotes inside CSV texts are written, and what shows it in a line.
# Backslash style, which Spark writes by default, has no two quotes in a row
# but in an empty text; doubled style has no quote after a backslash before
# anything but a quote, a comma or the end of a line.
CSV_QUOTES = {"backslash": "\\", "doubled": '"'}
_ONLY_DOUBLED = r'[^,"\\]""|(?:^|,)""[^,]'
_ONLY_BACKSLASH = r'\\"[^",\r\n]'
# The epoch milliseconds at the end of the name of an export's folder.
_MOVED_RUN = re.compile(r"_(\d+)$")


def read_plain_runs(
    spark: SparkSession, path: str, file_format: str | None, schema: StructType, csv_quotes: str | None = None
) -> list[DataFrame]:
    """Read bare data files, such as other jobs' exports, as rows of ``schema``.

    The files lie in ``path`` or in run folders below it (``<name>_<epoch
    millis>``).  Returns one table per run, oldest first; files directly in
    ``path`` and folders without a time come before the others.  An empty list
    stands for a folder without data files; a missing folder and a run that
    never finished writing are errors.

    Columns match by name; those that a run lacks are left out, others are an
    error.  CSV files have a header; an empty field is null and ``""`` an empty
    text.  Text isn't interpreted, so ``0042`` or ``NULL`` stay as they are.
    ``csv_quotes`` says how quotes inside texts are written: after a
    ``backslash`` (Spark's default) or ``doubled``.  Left out, the files show
    it; files that contradict it are an error.
    """
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"no folder {path}")
    found = [f for f in fs.list_dir(spark, path) if not f.name.startswith(("_", "."))]
    folders = [f for f in found if f.is_dir and "=" not in f.name]
    runs = []
    if len(folders) < len(found):
        # beside run folders, the data files of the folder itself are read by name
        runs.append([f.path for f in found if f not in folders] if folders else [path])
    for folder in sorted(folders, key=lambda f: (int(m[1]) if (m := _MOVED_RUN.search(f.name)) else -1, f.name)):
        content = {f.name for f in fs.list_dir(spark, folder.path)}
        if "_temporary" in content and "_SUCCESS" not in content:
            raise ValueError(f"the export to {folder.path} never finished")
        if any(not name.startswith(("_", ".")) for name in content):
            runs.append([folder.path])
    return [_read_plain(spark, paths, normalize_format(file_format), schema, csv_quotes) for paths in runs]


def _read_plain(spark: SparkSession, paths: list[str], file_format: str, schema: StructType, csv_quotes: str | None) -> DataFrame:
    if file_format == "parquet":
        rows = spark.read.parquet(*paths)
    else:
        options = {"header": "true", "multiLine": "true", "emptyValue": "", "mode": "FAILFAST"}
        # an empty field reads as this mark; were it empty too, "" would turn into null
        options["nullValue"] = "\u0001"
        options["unescapedQuoteHandling"] = "RAISE_ERROR"
        rows = spark.read.options(**options, escape=CSV_QUOTES[_quotes_in(spark, paths, csv_quotes)]).csv(paths)
    unknown = [c for c in rows.columns if c not in schema.names]
    if unknown:
        raise ValueError(f"files in {paths[0]} have columns the target lacks: {unknown}")
    return rows.select(*[F.col(f"`{c}`").cast(schema[c].dataType).alias(c) for c in rows.columns])


def _quotes_in(spark: SparkSession, paths: list[str], stated: str | None) -> str:
    """The quoting style of CSV files, checked against what was stated."""
    if stated is not None and stated not in CSV_QUOTES:
        raise ValueError(f"unknown CSV quotes {stated!r}; use one of {sorted(CSV_QUOTES)}")
    shown = [F.coalesce(F.bool_or(F.col("value").rlike(p)), F.lit(False)) for p in (_ONLY_BACKSLASH, _ONLY_DOUBLED)]
    backslash, doubled = spark.read.text(paths).agg(*shown).first()
    style = stated or ("doubled" if doubled else "backslash")
    if doubled if style == "backslash" else backslash:
        raise ValueError(f"quotes in {paths[0]} are not written in {style} style throughout")
    return style
