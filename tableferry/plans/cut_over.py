"""Cut-over: a loaded target is brought level with its source, deletions included."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.operators.compare import changed_rows
from tableferry.sinks.targets import FileTable, LoadResult
from tableferry.spec import WriteTuning


def level_with_source(
    target: FileTable, source: DataFrame, transferred: DataFrame, tuning: WriteTuning | None = None
) -> LoadResult:
    """Give every source key the source's row, and delete what the source has
    removed since it was transferred.

    ``transferred`` holds the keys of all rows ever loaded from the source (it
    may repeat them).  Only those are deleted, so rows that were written at the
    target itself stay.  A second call changes nothing.
    """
    key = list(target.key)
    current = target.read()
    values = [c for c in source.columns if c not in key]
    result = target.load(changed_rows(source, current, key, values), tuning, note={"cut_over": ["load"]})
    removed = transferred.select(*key).join(source.select(*key), key, "left_anti")
    target.delete(removed, note={"cut_over": ["delete"]})
    return result
