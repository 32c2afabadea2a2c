"""The artifact store's database: its tables, keys and where they are read.

The jobs in ``artifact_exports``, ``artifact_imports`` and
``artifact_staging`` move these tables.  Each job takes the session and a
source root, the folder where every table is kept as ``<name>.parquet``
(the offline form of the source cluster), and returns a DataFrame.  Jobs
that write do so under a fresh folder in the session's shared root and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.session import configure_session, new_work_dir
from tableferry.sources import fs
from tableferry.sources.endpoints import ParquetSource
from tableferry.sources.staging import StagingArea

# Database addresses (keyspace, table) of the tables and the names of the
# datasets holding them.
TABLES = {
    ("storage", "path_map"): "path_map",
    ("storage", "reverse_map"): "reverse_map",
    ("tracking", "records"): "tracking_records",
    ("registry", "stores"): "store_registry",
}
ADDRESS = {name: addr for addr, name in TABLES.items()}

# Primary keys.
PATH_MAP_KEY = ("filesystem", "parent_path", "filename")
KEYS = {
    "path_map": PATH_MAP_KEY,
    "target_path_map": PATH_MAP_KEY,
    "reverse_map": ("file_id",),
    "tracking_records": ("record_id",),
    "store_registry": ("store_key",),
}
# The non-key columns of a path map row.
PATH_MAP_VALUES = ("creation", "size", "file_id", "file_storage", "checksum")
PATH_MAP_COLUMNS = PATH_MAP_KEY + PATH_MAP_VALUES


def start(spark: SparkSession) -> SparkSession:
    return configure_session(spark)


def source(spark: SparkSession, root: str) -> ParquetSource:
    """The source database, read from ``<root>/<name>.parquet``."""
    return ParquetSource.from_root(spark, root, TABLES)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any table of the source root by dataset name (also the staged and
    target path maps)."""
    return spark.read.parquet(fs.join(root, f"{name}.parquet"))


def staging_area(spark: SparkSession, purpose: str) -> StagingArea:
    """A fresh staging area under the session's shared root."""
    return StagingArea(spark, new_work_dir(spark, purpose))


def complete_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged path map rows of complete runs."""
    return table(spark, root, "staged_path_map").where("run_complete")
