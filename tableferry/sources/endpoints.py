"""Source endpoints: where the tables to export are read from.

An endpoint turns a ``(keyspace, table)`` address into a DataFrame of the
whole table.  :class:`CassandraSource` reads through the Spark Cassandra
connector; :class:`ParquetSource` reads tables kept as Parquet datasets,
which is also how the jobs run without a database.
"""

from __future__ import annotations

from typing import Mapping, Protocol

from pyspark.sql import DataFrame, SparkSession

from tableferry.sources import fs
from tableferry.spec import Connection

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


class TableNotFound(LookupError):
    """The endpoint has no table at that address."""


class SourceEndpoint(Protocol):
    def read(self, keyspace: str, table: str) -> DataFrame: ...


class ParquetSource:
    """Tables stored as Parquet datasets, addressed by ``(keyspace, table)``.

    ``tables`` maps each address to a dataset path; an address not in the
    mapping is :class:`TableNotFound`.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[tuple[str, str], str]):
        self.spark = spark
        self.tables = dict(tables)

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, names: Mapping[tuple[str, str], str]) -> "ParquetSource":
        """Datasets named ``<root>/<name>.parquet`` for each address."""
        return cls(spark, {addr: fs.join(root, f"{name}.parquet") for addr, name in names.items()})

    def read(self, keyspace: str, table: str) -> DataFrame:
        path = self.tables.get((keyspace, table))
        if path is None:
            raise TableNotFound(f"no table {keyspace}.{table}")
        return self.spark.read.parquet(path)


class CassandraSource:
    """Whole-table reads through the Cassandra connector, at QUORUM with a
    30 s connect timeout (from the connection's options)."""

    def __init__(self, spark: SparkSession, connection: Connection):
        self.spark = spark
        self.connection = connection

    def __repr__(self) -> str:
        return f"CassandraSource(host={self.connection.host!r})"

    def read(self, keyspace: str, table: str) -> DataFrame:
        return (
            self.spark.read.format(CASSANDRA_FORMAT)
            .options(keyspace=keyspace, table=table, **self.connection.connector_options())
            .load()
        )
