"""Transfer job specifications: what to move, where to stage it, how to load it.

A job is an ordered list of table entries plus one connection, one staging
choice (snapshot volume or shared object store) and one file format.  The
field names follow the YAML configuration users already write (camelCase
keys are accepted by :meth:`TransferJob.from_mapping`), and every scalar is
kept as text until it is converted explicitly, so ``0123`` or ``no`` are
never reinterpreted by a YAML loader.

Secrets (database password, object-store keys) are excluded from ``repr``,
from :meth:`TransferJob.describe` and from everything the jobs log or store.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import Any, Mapping

# Write-tuning defaults applied to every missing value.
DEFAULT_CONSISTENCY = "QUORUM"
DEFAULT_BATCH_ROWS = 2000
DEFAULT_BATCH_BYTES = 10485760
DEFAULT_CONCURRENT_WRITES = 50

# Consistency levels a write may ask for.
CONSISTENCY_LEVELS = (
    "ANY",
    "ONE",
    "TWO",
    "THREE",
    "QUORUM",
    "ALL",
    "LOCAL_QUORUM",
    "EACH_QUORUM",
    "LOCAL_ONE",
)

# Problem codes reported by validation.
PROBLEM_FORMAT = "format"
PROBLEM_CONSISTENCY = "consistency"
PROBLEM_TUNING = "tuning"
PROBLEM_VIEW = "view"
PROBLEM_DESTINATION = "destination"

_DIGITS = re.compile(r"^[0-9]+\Z")
_BLANK = re.compile(r"^[ \t\n\x0b\f\r]*$")
INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1


def resolve_format(value: str | None) -> str | None:
    """``csv``/``parquet`` when the value equals one ignoring case, ``parquet``
    when absent, otherwise ``None`` (rejected: a misspelt format must not
    silently become Parquet)."""
    if value is None:
        return "parquet"
    low = value.lower()
    return low if low in ("csv", "parquet") else None


def resolve_consistency(value: str | None) -> str:
    """Upper-cased level; absent or empty means QUORUM."""
    if value is None or value == "":
        return DEFAULT_CONSISTENCY
    return value.upper()


def resolve_count(value: str | None, default: int, limit: int) -> int | None:
    """A positive whole number written only with digits; absent or empty
    means ``default``; anything else (``5OO``, `` 500``, ``-1``, ``1M``)
    is ``None``."""
    if value is None or value == "":
        return default
    if not _DIGITS.match(value):
        return None
    n = int(value)
    return n if 0 < n <= limit else None


def resolve_filter(value: str | None) -> str | None:
    """A blank filter means no filter."""
    if value is None or _BLANK.match(value):
        return None
    return value


@dataclass(frozen=True)
class WriteTuning:
    """Per-table write settings for the target database connector."""

    consistency: str | None = DEFAULT_CONSISTENCY
    batch_rows: int | None = DEFAULT_BATCH_ROWS
    batch_bytes: int | None = DEFAULT_BATCH_BYTES
    concurrent_writes: int | None = DEFAULT_CONCURRENT_WRITES

    @classmethod
    def from_text(
        cls,
        consistency: str | None = None,
        batch_rows: str | None = None,
        batch_bytes: str | None = None,
        concurrent_writes: str | None = None,
    ) -> "WriteTuning":
        return cls(
            resolve_consistency(consistency),
            resolve_count(batch_rows, DEFAULT_BATCH_ROWS, INT_MAX),
            resolve_count(batch_bytes, DEFAULT_BATCH_BYTES, LONG_MAX),
            resolve_count(concurrent_writes, DEFAULT_CONCURRENT_WRITES, INT_MAX),
        )

    def problems(self) -> list[str]:
        out = []
        if self.consistency not in CONSISTENCY_LEVELS:
            out.append(PROBLEM_CONSISTENCY)
        if None in (self.batch_rows, self.batch_bytes, self.concurrent_writes):
            out.append(PROBLEM_TUNING)
        return out

    def connector_options(self) -> dict[str, str]:
        """Writer options of the Cassandra connector for this table."""
        if self.problems():
            raise ValueError(f"invalid write tuning: {', '.join(self.problems())}")
        return {
            "spark.cassandra.output.consistency.level": str(self.consistency),
            "spark.cassandra.output.batch.size.rows": str(self.batch_rows),
            "spark.cassandra.output.batch.size.bytes": str(self.batch_bytes),
            "spark.cassandra.output.concurrent.writes": str(self.concurrent_writes),
        }


@dataclass(frozen=True)
class TableEntry:
    """One table of a job.

    ``filter`` is a Spark SQL predicate evaluated against the table registered
    under ``temp_view``; it may refer to views of earlier entries.  ``columns``
    narrows the export to some columns, ``key`` names the primary key used
    when loading into a file-backed target.
    """

    keyspace: str
    table: str
    temp_view: str | None = None
    filter: str | None = None
    id: str | None = None
    tuning: WriteTuning = field(default_factory=WriteTuning)
    columns: tuple[str, ...] | None = None
    key: tuple[str, ...] | None = None
    file_format: str | None = None
    # how bare CSV files write quotes inside texts: "backslash" or "doubled"
    csv_quotes: str | None = None

    @property
    def address(self) -> tuple[str, str]:
        return (self.keyspace, self.table)

    @property
    def name(self) -> str:
        return f"{self.keyspace}.{self.table}"

    def problems(self) -> list[str]:
        out = list(self.tuning.problems())
        if self.temp_view is None:
            out.append(PROBLEM_VIEW)
        return out


@dataclass(frozen=True)
class Connection:
    host: str | None = None
    port: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    def connector_options(self) -> dict[str, str]:
        opts = {
            "spark.cassandra.connection.host": self.host or "",
            "spark.cassandra.connection.port": (self.port or "9042").strip(),
            "spark.cassandra.connection.timeoutMS": "30000",
            "spark.cassandra.input.consistency.level": DEFAULT_CONSISTENCY,
        }
        if self.user is not None:
            opts["spark.cassandra.auth.username"] = self.user
        if self.password is not None:
            opts["spark.cassandra.auth.password"] = self.password
        return opts


@dataclass(frozen=True)
class ObjectStore:
    """A bucket for the shared staging layout."""

    bucket: str | None = None
    region: str | None = None
    access_key_id: str | None = field(default=None, repr=False)
    secret_access_key: str | None = field(default=None, repr=False)

    def root(self, prefix: str = "") -> str:
        base = f"s3a://{self.bucket}"
        return f"{base}/{prefix.strip('/')}" if prefix else base

    def hadoop_options(self) -> dict[str, str]:
        """S3A settings for the bucket: credentials, regional endpoint and
        multipart transfer sizes."""
        return {
            "fs.s3a.access.key": self.access_key_id or "",
            "fs.s3a.secret.key": self.secret_access_key or "",
            "fs.s3a.endpoint": f"s3.{self.region}.amazonaws.com",
            "fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
            "fs.s3a.multipart.uploads.enabled": "true",
            "fs.s3a.multipart.size": "10485760",
            "fs.s3a.block.size": "256M",
            "fs.s3a.threads.max": "16",
            "fs.s3a.connection.maximum": "16",
        }


def yaml_load_text(text: str):
    """Parse YAML keeping every scalar as text except nulls."""
    try:
        import yaml
    except ImportError as exc:  # PyYAML is optional
        raise RuntimeError("reading YAML job files needs PyYAML") from exc

    class TextLoader(yaml.SafeLoader):
        pass

    TextLoader.yaml_implicit_resolvers = {}
    TextLoader.add_implicit_resolver(
        "tag:yaml.org,2002:null", re.compile(r"^(?:~|null|Null|NULL|)$"), ["~", "n", "N", ""]
    )
    return yaml.load(text, Loader=TextLoader)


@dataclass(frozen=True)
class TransferJob:
    name: str
    tables: tuple[TableEntry, ...]
    shared_storage: bool = False
    file_format: str | None = "parquet"
    connection: Connection = field(default_factory=Connection)
    object_store: ObjectStore | None = None

    @classmethod
    def from_mapping(cls, spec: Mapping[str, Any], name: str = "job") -> "TransferJob":
        """Build a job from a parsed configuration document.

        Accepts the camelCase keys of the YAML configuration and the
        snake_case keys of the job table alike.
        """

        def get(d: Mapping[str, Any], *keys: str) -> Any:
            for k in keys:
                if k in d and d[k] is not None:
                    return d[k]
            return None

        def text(v: Any) -> str | None:
            return None if v is None else str(v)

        entries = []
        for t in get(spec, "tables") or []:
            entries.append(
                TableEntry(
                    keyspace=text(get(t, "keyspace")),
                    table=text(get(t, "table", "table_name")),
                    temp_view=text(get(t, "tempView", "temp_view")),
                    filter=resolve_filter(text(get(t, "filter"))),
                    id=text(get(t, "id")),
                    tuning=WriteTuning.from_text(
                        text(get(t, "outputConsistencyLevel", "output_consistency_level")),
                        text(get(t, "outputBatchSizeRows", "output_batch_size_rows")),
                        text(get(t, "outputBatchSizeBytes", "output_batch_size_bytes")),
                        text(get(t, "outputConcurrentWrites", "output_concurrent_writes")),
                    ),
                    columns=tuple(get(t, "columns")) if get(t, "columns") else None,
                    key=tuple(get(t, "key")) if get(t, "key") else None,
                    csv_quotes=text(get(t, "csvQuotes", "csv_quotes")),
                )
            )
        shared = get(spec, "sharedStorage", "shared_storage")
        store = None
        if get(spec, "bucketName", "bucket_name") is not None:
            store = ObjectStore(
                bucket=text(get(spec, "bucketName", "bucket_name")),
                region=text(get(spec, "bucketRegion", "bucket_region")),
                access_key_id=text(get(spec, "awsAccessKeyID", "aws_access_key_id")),
                secret_access_key=text(get(spec, "awsSecretAccessKey", "aws_secret_access_key")),
            )
        return cls(
            name=text(get(spec, "job_name", "name")) or name,
            tables=tuple(entries),
            shared_storage=bool(shared) if shared is not None else False,
            file_format=resolve_format(text(get(spec, "fileFormat", "file_format"))),
            connection=Connection(
                host=text(get(spec, "host")),
                port=text(get(spec, "port")),
                user=text(get(spec, "user")),
                password=text(get(spec, "password")),
            ),
            object_store=store,
        )

    @classmethod
    def from_yaml(cls, text: str, name: str = "job") -> "TransferJob":
        """Build a job from a YAML configuration document.

        Scalars are read as text (a YAML 1.1 loader would turn ``0123``
        into 83 and ``no`` into false); only ``null``, ``~`` and empty
        values mean "absent", and booleans are converted explicitly.
        """
        doc = yaml_load_text(text) or {}
        shared = doc.get("sharedStorage", doc.get("shared_storage"))
        if isinstance(shared, str):
            doc = {**doc, "sharedStorage": shared.strip().lower() in ("true", "yes", "on", "1")}
        return cls.from_mapping(doc, name=name)

    def entry_problems(self) -> list[list[str]]:
        """Sorted distinct problem codes per entry, in job order."""
        out = []
        for i, entry in enumerate(self.tables):
            problems = set(entry.problems())
            if self.file_format is None:
                problems.add(PROBLEM_FORMAT)
            if self.shared_storage and any(
                j != i and other.address == entry.address for j, other in enumerate(self.tables)
            ):
                problems.add(PROBLEM_DESTINATION)
            out.append(sorted(problems))
        return out

    def validate(self) -> None:
        """Raise before any work if an entry of the job cannot run."""
        bad = [
            f"#{i + 1} {self.tables[i].name}: {', '.join(p)}"
            for i, p in enumerate(self.entry_problems())
            if p
        ]
        if bad:
            raise ValueError(f"job {self.name!r} is invalid: " + "; ".join(bad))

    def describe(self) -> dict[str, Any]:
        """A loggable summary that carries no secret."""
        return {
            "name": self.name,
            "shared_storage": self.shared_storage,
            "file_format": self.file_format,
            "host": self.connection.host,
            "tables": [
                {"table": e.name, "view": e.temp_view, "filter": e.filter, "id": e.id} for e in self.tables
            ],
        }
