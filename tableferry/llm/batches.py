"""Helpers shared by the corpus operators: Arrow batches and work tables."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tableferry.session import new_work_dir

# Rows per Arrow batch between Spark and Python: texts can be megabytes long,
# so a batch of the default 10,000 rows might not fit a worker's memory.
BATCH_ROWS = 500


def read_table(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_root}/{name}.parquet")


def small_batches(frame: DataFrame) -> DataFrame:
    """The same table, once its session hands texts to Python in small batches."""
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return frame


def map_batches(frame: DataFrame, function: Callable[..., dict], schema: str) -> DataFrame:
    """Call ``function(column=[values], ...)`` for each batch of rows.

    It returns the output columns as lists or arrays, of any common length.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(function(**batch.to_pydict()), schema=arrow)

    return small_batches(frame).mapInArrow(run, schema)


def filter_texts(frame: DataFrame, keep: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The rows, with all columns, for whose ``text`` the function returns true."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(keep(batch.column("text").to_pylist()), pa.bool_()))

    return small_batches(frame).mapInArrow(run, frame.schema)


def save(frame: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation of what came
    before, and later steps read only the columns they need (and only the
    files, where they filter on a column of ``partition_by``).
    """
    spark = frame.sparkSession
    path = f"{new_work_dir(spark, purpose)}/table"
    frame.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
