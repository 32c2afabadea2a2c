"""Move tables between clusters with Spark: export, stage losslessly, load by key."""

from tableferry.session import configure_session
from tableferry.sinks.targets import CassandraTable, FileTable
from tableferry.sources.endpoints import CassandraSource, ParquetSource
from tableferry.sources.staging import StagedDataset, StagingArea
from tableferry.spec import TableEntry, TransferJob, WriteTuning

__all__ = [
    "CassandraSource",
    "CassandraTable",
    "FileTable",
    "ParquetSource",
    "StagedDataset",
    "StagingArea",
    "TableEntry",
    "TransferJob",
    "WriteTuning",
    "configure_session",
]
