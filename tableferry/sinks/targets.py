"""Load targets: tables that take staged rows as an upsert by primary key.

* :class:`CassandraTable` appends through the Cassandra connector with the
  table's write tuning; an insert there is already an upsert by key.  It
  needs the connector on the classpath.
* :class:`FileTable` gives the same result on files: a versioned Parquet
  table, optionally bucketed by key.  A load reads the current version,
  merges the incoming rows by key and writes a new version folder; the
  version marker is written last, so readers switch only to a whole version
  and a failed load leaves the previous one current.  Loading never
  overwrites a path it is reading.

Rows with a null key column are refused: they are never loaded, and when a
quarantine dataset is given they are staged there for inspection.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.functions.columns import key_complete
from tableferry.operators.upsert import dedupe_latest, refuse_null_keys, split_null_keys, upsert
from tableferry.sources import fs
from tableferry.sources.staging import StagedDataset
from tableferry.spec import WriteTuning

VERSION_MARKER = "_VERSION"
_VERSION_RE = re.compile(r"^v-(\d{10})$")
CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"

# Bytes per bucket when a bucket count is derived from a size.  One task sorts
# and merges a bucket, and needs a multiple of this for the unpacked rows.
BUCKET_BYTES = 64 * 1024 * 1024
# A row counts for at least so many bytes: files of repetitive rows are far
# smaller than what a task holds of them.
ROW_BYTES = 512


def buckets_for(spark: SparkSession, size: int, bytes_per_bucket: int = BUCKET_BYTES) -> int:
    """One bucket per ``bytes_per_bucket``, at least one and at most as many
    as Spark allows."""
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets", "100000"))
    return min(max(1, -(-size // bytes_per_bucket)), most)


def suggest_buckets(spark: SparkSession, path: str, bytes_per_bucket: int = BUCKET_BYTES) -> int:
    """A bucket count for a table of the size of the Parquet dataset at ``path``."""
    size = max(fs.total_bytes(spark, path), ROW_BYTES * spark.read.parquet(path).count())
    return buckets_for(spark, size, bytes_per_bucket)


@dataclass(frozen=True)
class LoadResult:
    """Incoming rows with a whole key, and those refused for a null in it."""

    loaded_rows: int
    refused_rows: int
    version: int | None = None


def _folders(df: DataFrame) -> set[str]:
    """The folders of the files that ``df`` reads, far fewer than the files."""
    return {path.rsplit("/", 1)[0] for path in df.inputFiles()}


class FileTable:
    """A Parquet table with a primary key, updated by versioned upserts.

    With ``buckets`` each version is written bucketed and sorted by the key
    (Spark bucketing, registered in the session catalog as an external
    table while it is read or written).  A load then joins the current
    version where it lies: only the incoming rows are shuffled, into the
    table's buckets, instead of both sides.  A table that has outgrown its
    buckets twofold gets more of them with the next load.

    One writer per table at a time: version numbers are taken from a
    listing, so two concurrent loads would race for the same number (one
    of them fails on the existing folder and loses nothing).
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = tuple(key)
        self.buckets = buckets

    def __repr__(self) -> str:
        return f"FileTable({self.root!r}, key={self.key})"

    @property
    def identity(self) -> str:
        return self.root

    # versions ----------------------------------------------------------
    def _versions(self) -> list[tuple[int, dict]]:
        out = []
        for st in fs.list_dir(self.spark, self.root):
            m = _VERSION_RE.match(st.name)
            marker = fs.join(st.path, VERSION_MARKER)
            if st.is_dir and m and fs.exists(self.spark, marker):
                out.append((int(m.group(1)), json.loads(fs.read_text(self.spark, marker))))
        return sorted(out, key=lambda v: v[0])

    def current(self) -> tuple[int, dict]:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"target table {self.root} does not exist")
        return versions[-1]

    def exists(self) -> bool:
        return bool(self._versions())

    def schema(self) -> StructType:
        return StructType.fromJson(self.current()[1]["schema"])

    def _read_version(self, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if manifest["data"] is None:
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        if manifest.get("buckets"):
            return self._bucketed(manifest["data"], schema, int(manifest["buckets"]))
        return self.spark.read.schema(schema).parquet(manifest["data"])

    def _catalog_name(self, path: str) -> str:
        return "tableferry_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:20]

    def _bucketed(self, path: str, schema: StructType, buckets: int) -> DataFrame:
        """A bucketed version, through an external catalog entry (the entry
        only describes the files; dropping it never touches them)."""
        name = self._catalog_name(path)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        key = ", ".join(f"`{k}`" for k in self.key)
        location = path.replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return self.spark.table(name)

    def read(self, version: int | None = None) -> DataFrame:
        """The table as it is, or as an earlier version left it."""
        return self._read_version(self.current()[1] if version is None else dict(self._versions())[version])

    def version_before(self, version: int) -> int:
        """The version that a load, deletion or replacement started from."""
        return dict(self._versions())[version]["after"]

    def history(self) -> list[dict]:
        """Manifests of every committed version, oldest first."""
        return [m for _, m in self._versions()]

    # commits -----------------------------------------------------------
    def _next_number(self) -> int:
        """One past every version folder, complete or left by a failed load."""
        taken = [int(m.group(1)) for st in fs.list_dir(self.spark, self.root) if (m := _VERSION_RE.match(st.name))]
        return max(taken) + 1 if taken else 0

    @contextmanager
    def _bucket_shuffles(self):
        """Plan this table's writes with one shuffle partition per bucket, so
        incoming rows are shuffled straight into the buckets and the
        bucketed version needs no exchange."""
        if not self.buckets:
            yield
            return
        key = "spark.sql.shuffle.partitions"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, str(self.buckets))
        try:
            yield
        finally:
            self.spark.conf.set(key, before)

    def _grow_buckets(self, manifest: dict, incoming: DataFrame, incoming_rows: int = 0) -> None:
        """Keep the table's bucket count, or raise it to suit what the current
        version and the incoming rows hold, by their files or by their number."""
        self.buckets = self.buckets or manifest.get("table_buckets")
        if self.buckets:
            size = sum(fs.total_bytes(self.spark, p) for p in [manifest["data"], *_folders(incoming)] if p)
            rows = manifest["rows"]
            if rows is None:
                rows = self._read_version(manifest).count()
            needed = buckets_for(self.spark, max(size, ROW_BYTES * (rows + incoming_rows)))
            if needed >= 2 * self.buckets:
                self.buckets = needed

    def _commit(self, df: DataFrame, info: dict) -> tuple[int, int]:
        number = self._next_number()
        path = fs.join(self.root, f"v-{number:010d}")
        observed = Observation(f"table_rows_{number}")
        counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        with self._bucket_shuffles():
            if self.buckets:
                name = self._catalog_name(path)
                (
                    counted.write.mode("errorifexists")
                    .format("parquet")
                    .bucketBy(self.buckets, *self.key)
                    .sortBy(*self.key)
                    .option("path", path)
                    .saveAsTable(name)
                )
            else:
                counted.write.mode("errorifexists").parquet(path)
        manifest = {
            "version": number,
            "data": path,
            "rows": int(observed.get["rows"]),
            "schema": json.loads(df.schema.json()),
            "buckets": self.buckets,
            "table_buckets": self.buckets,
            "committed_at": int(time.time() * 1000),
            **info,
        }
        fs.write_text(self.spark, fs.join(path, VERSION_MARKER), json.dumps(manifest))
        return number, manifest["rows"]

    @classmethod
    def create(cls, spark: SparkSession, root: str, key: Sequence[str], rows: DataFrame, buckets: int | None = None) -> "FileTable":
        """A new table whose first version holds ``rows``."""
        table = cls(spark, root, key, buckets)
        if table.exists():
            raise FileExistsError(f"target table {root} already exists")
        table._commit(rows, {"loaded": "create"})
        return table

    @classmethod
    def create_empty(cls, spark: SparkSession, root: str, key: Sequence[str], schema: StructType, buckets: int | None = None) -> "FileTable":
        """A new table with no rows: version 0 is a manifest alone."""
        return cls._register(spark, root, key, schema, None, 0, "create", buckets)

    @classmethod
    def adopt(cls, spark: SparkSession, root: str, key: Sequence[str], data_path: str, buckets: int | None = None) -> "FileTable":
        """Register an existing Parquet dataset as version 0, without copying
        it.  Later versions are bucketed if ``buckets`` is given."""
        return cls._register(spark, root, key, spark.read.parquet(data_path).schema, data_path, None, "adopt", buckets)

    @classmethod
    def _register(cls, spark, root, key, schema: StructType, data: str | None, rows: int | None, how: str, buckets: int | None = None) -> "FileTable":
        table = cls(spark, root, key, buckets)
        if table.exists():
            raise FileExistsError(f"target table {root} already exists")
        path = fs.join(table.root, f"v-{0:010d}")
        fs.mkdirs(spark, path)
        manifest = {
            "version": 0,
            "data": data,
            "rows": rows,
            "schema": json.loads(schema.json()),
            "committed_at": int(time.time() * 1000),
            "loaded": how,
            "buckets": None,
            "table_buckets": buckets,
        }
        fs.write_text(spark, fs.join(path, VERSION_MARKER), json.dumps(manifest))
        return table

    def load(
        self,
        incoming: DataFrame,
        tuning: WriteTuning | None = None,
        order_by: Sequence[str] = (),
        quarantine: StagedDataset | None = None,
        note: dict | None = None,
    ) -> LoadResult:
        """Upsert ``incoming`` by the table's key and commit a new version.

        Rows with a null key column are refused.  Among incoming rows with
        the same key the greatest ``order_by`` values win (``order_by``
        columns are not loaded unless the table has them).  ``tuning`` is
        recorded with the version; a file table has no write batching.
        """
        tuning = tuning or WriteTuning()
        if tuning.problems():
            raise ValueError(f"invalid write tuning for {self.root}: {tuning.problems()}")
        number_now, manifest = self.current()
        schema = StructType.fromJson(manifest["schema"])
        unknown = [c for c in incoming.columns if c not in schema.names and c not in order_by]
        if unknown:
            raise ValueError(f"incoming rows have columns the target lacks: {unknown}")
        if quarantine is not None:
            quarantine.write_run(split_null_keys(incoming, self.key)[1])
        # a pass over the key columns alone
        complete = key_complete(self.key)
        loaded, refused = incoming.agg(F.count_if(complete), F.count_if(~complete)).first()
        self._grow_buckets(manifest, incoming, loaded)
        loadable = refuse_null_keys(incoming, self.key)
        ranked = dedupe_latest(loadable, self.key, order_by)
        keep = [c for c in ranked.columns if c not in order_by or c in schema.names]
        ranked = ranked.select(*[F.col(f"`{c}`") for c in keep])
        if manifest.get("rows") == 0:
            # first load into an empty table: nothing to merge with
            merged = ranked.select(
                *[
                    (F.col(f"`{f.name}`") if f.name in keep else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in schema.fields
                ]
            )
        else:
            merged = upsert(self._read_version(manifest), ranked, self.key)
        info = {"loaded": "upsert", "after": number_now, "tuning": tuning.__dict__, **(note or {})}
        number, _ = self._commit(merged, info)
        return LoadResult(loaded, refused, number)

    def delete(self, keys: DataFrame, note: dict | None = None) -> int:
        """Delete the rows whose key is in ``keys`` and commit a new version;
        returns the rows left.  Keys the table lacks do no harm."""
        number_now, manifest = self.current()
        self._grow_buckets(manifest, keys)
        left = self._read_version(manifest).join(keys.select(*self.key), list(self.key), "left_anti")
        left = left.select(*[F.col(f"`{c}`") for c in self.schema().names])
        return self._commit(left, {"loaded": "delete", "after": number_now, **(note or {})})[1]

    def replace(self, rows: DataFrame, note: dict | None = None) -> int:
        """Commit ``rows``, one for each key, as the table's whole content;
        returns how many there are.  Readers see the earlier content until then."""
        number_now, manifest = self.current()
        schema = StructType.fromJson(manifest["schema"])
        if sorted(rows.columns) != sorted(schema.names):
            raise ValueError(f"a replacement needs the columns {schema.names}, not {rows.columns}")
        self._grow_buckets(manifest, rows)
        rows = rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
        return self._commit(rows, {"loaded": "replace", "after": number_now, **(note or {})})[1]

    def applied(self, label: str) -> list:
        """Values recorded under ``label`` by committed loads (progress)."""
        out = []
        for m in self.history():
            out.extend(m.get(label, []))
        return out


class CassandraTable:
    """A Cassandra table loaded through the Spark Cassandra connector."""

    def __init__(self, spark: SparkSession, keyspace: str, table: str, key: Sequence[str], connection_options: dict | None = None):
        self.spark = spark
        self.keyspace = keyspace
        self.table = table
        self.key = tuple(key)
        self.connection_options = dict(connection_options or {})

    def __repr__(self) -> str:
        return f"CassandraTable({self.keyspace}.{self.table})"

    @property
    def identity(self) -> str:
        """Host, port and table; no credentials."""
        where = sorted(f"{k}={v}" for k, v in self.connection_options.items() if k.endswith((".host", ".port")))
        return "|".join([*where, self.keyspace, self.table])

    def read(self) -> DataFrame:
        return (
            self.spark.read.format(CASSANDRA_FORMAT)
            .options(keyspace=self.keyspace, table=self.table, **self.connection_options)
            .load()
        )

    def writer_options(self, tuning: WriteTuning) -> dict[str, str]:
        return {"keyspace": self.keyspace, "table": self.table, **self.connection_options, **tuning.connector_options()}

    # The database keeps the last write per key, so runs appended one after
    # another in run order leave the newest run's rows; no shuffle is needed.
    appends_in_order = True

    def load(
        self,
        incoming: DataFrame,
        tuning: WriteTuning | None = None,
        order_by: Sequence[str] = (),
        quarantine: StagedDataset | None = None,
        note: dict | None = None,
    ) -> LoadResult:
        """Append, which Cassandra applies as an upsert by primary key.

        Rows are written as they are scanned (no shuffle); among rows with
        one key in the same load the database keeps one of them.  Loads of
        several runs must therefore come one run at a time, in run order,
        which :func:`tableferry.plans.load.import_runs` does for this
        target.  ``order_by`` columns are not written.
        """
        tuning = tuning or WriteTuning()
        if quarantine is not None:
            quarantine.write_run(split_null_keys(incoming, self.key)[1])
        refused = incoming.where(~key_complete(self.key)).count()
        observed = Observation(f"loaded_rows_{uuid.uuid4().hex[:8]}")
        (
            refuse_null_keys(incoming, self.key).drop(*order_by)
            .observe(observed, F.count(F.lit(1)).alias("rows"))
            .write.format(CASSANDRA_FORMAT)
            .options(**self.writer_options(tuning))
            .mode("append")
            .save()
        )
        return LoadResult(int(observed.get["rows"]), refused)
