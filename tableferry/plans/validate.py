"""Validation of submitted job specs, resolved per table entry.

For every entry of every job: the settings it would run with (defaults
applied) and the problems that would stop it.  Secrets in the job table
(password, object-store keys) are never selected, so they cannot reach the
output, the logs or any stored file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions import job_rules as R
from tableferry.spec import (
    PROBLEM_CONSISTENCY,
    PROBLEM_DESTINATION,
    PROBLEM_FORMAT,
    PROBLEM_TUNING,
    PROBLEM_VIEW,
)


def validate_jobs(jobs: DataFrame) -> DataFrame:
    """One row per table entry: resolved settings, ``problems`` (sorted
    distinct codes) and ``valid``.

    ``destination``: with shared storage, two entries of one job naming the
    same keyspace and table would write the same location, so the later
    one would replace the earlier.  A job's entries are one list in one row,
    so the count of entries with the same address is taken inside the row
    (no grouping, no shuffle).
    """
    tables = F.col("tables")

    def same_place(e):
        return F.size(
            F.filter(tables, lambda x: x["keyspace"].eqNullSafe(e["keyspace"]) & x["table"].eqNullSafe(e["table"]))
        )

    per_entry = F.transform(
        tables, lambda e, i: F.struct((i + 1).alias("position"), e.alias("t"), same_place(e).alias("same_place"))
    )
    entries = jobs.select(
        "job_id",
        F.coalesce(F.col("shared_storage"), F.lit(False)).alias("shared_storage"),
        R.file_format(F.col("file_format")).alias("file_format"),
        F.explode(per_entry).alias("e"),
    ).select(
        "job_id",
        F.col("e.position").cast("int").alias("position"),
        F.col("e.t.keyspace").alias("keyspace"),
        F.col("e.t.table").alias("table_name"),
        "file_format",
        "shared_storage",
        R.consistency(F.col("e.t.output_consistency_level")).alias("consistency"),
        R.batch_rows(F.col("e.t.output_batch_size_rows")).alias("batch_rows"),
        R.batch_bytes(F.col("e.t.output_batch_size_bytes")).alias("batch_bytes"),
        R.concurrent_writes(F.col("e.t.output_concurrent_writes")).alias("concurrent_writes"),
        R.filter_text(F.col("e.t.filter")).alias("filter"),
        F.col("e.t.temp_view").isNull().alias("_no_view"),
        F.col("e.same_place").alias("_entries"),
    )
    codes = F.array(
        F.when(F.col("file_format").isNull(), F.lit(PROBLEM_FORMAT)),
        F.when(~R.consistency_known(F.col("consistency")), F.lit(PROBLEM_CONSISTENCY)),
        F.when(
            F.col("batch_rows").isNull() | F.col("batch_bytes").isNull() | F.col("concurrent_writes").isNull(),
            F.lit(PROBLEM_TUNING),
        ),
        F.when(F.col("_no_view"), F.lit(PROBLEM_VIEW)),
        F.when(F.col("shared_storage") & (F.col("_entries") > 1), F.lit(PROBLEM_DESTINATION)),
    )
    problems = F.array_sort(F.array_distinct(F.array_compact(codes)))
    return entries.select(
        "job_id",
        "position",
        "keyspace",
        "table_name",
        "file_format",
        "shared_storage",
        "consistency",
        "batch_rows",
        "batch_bytes",
        "concurrent_writes",
        "filter",
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
    )
