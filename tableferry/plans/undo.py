"""Undoing a load, with regard for what was written since."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.functions.columns import rows_equal
from tableferry.operators.compare import changed_rows
from tableferry.sinks.targets import FileTable


def undo_load(target: FileTable, version: int) -> None:
    """Take back what the load that made ``version`` changed.

    A key that still holds what the load wrote gets its earlier row back, or goes
    if it had none.  Keys changed or deleted since, and keys that the load didn't
    change, stay as they are.  A second call changes nothing.  The table's versions
    hold all that is needed.
    """
    before, after, current = target.read(target.version_before(version)), target.read(version), target.read()
    key = list(target.key)
    written = changed_rows(after, before, key, [c for c in after.columns if c not in key])
    still = _present(written, current).select(*key)
    target.load(before.join(still, key, "left_semi"), note={"undone": [version]})
    target.delete(still.join(before.select(*key), key, "left_anti"), note={"undone": [version]})


def _present(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The rows that the table holds unchanged."""
    return rows.alias("a").join(table.alias("b"), rows_equal(rows.columns, "a", "b"), "left_semi")
