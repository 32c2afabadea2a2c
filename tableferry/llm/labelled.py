"""A bounded sample of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None
) -> DataFrame:
    """The columns of ``documents`` and ``label`` (int) of at most ``rows``
    labelled documents, chosen by a hash of the id, so evenly and repeatably.

    Rows without an id or label and those that aren't ``usable`` are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.where(usable)
    chosen = (
        known.groupBy(F.col("doc_id").cast("long").alias("_id")).agg(F.max(label).cast("int").alias(label))
        .orderBy(F.xxhash64("_id"), "_id").limit(rows)
    )
    columns = [F.col(f"d.{name}") for name in documents.columns if name != label]
    return (
        documents.alias("d").join(F.broadcast(chosen).alias("l"), F.col("d.doc_id").cast("long") == F.col("l._id"))
        .select(*columns, F.col(f"l.{label}"))
    )
