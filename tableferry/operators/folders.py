"""What lies below every folder of a tree of paths, at every depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folders_above(path: Column) -> Column:
    """Every beginning of ``path`` that ends with a slash; none without a slash."""
    parts = F.split(path, "/", -1)
    numbers = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(numbers, lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))


def usage_by_folder(files: DataFrame, store: str, folder: str, size: str, content: str) -> DataFrame:
    """``files``, ``bytes`` and ``stored_bytes`` below each folder of each store.

    ``stored_bytes`` counts content that several files share (equal, non-null
    ``content``) once, at its greatest size; null sizes count as 0.  Files are
    summed per folder and content before they are repeated for the folders
    above, so folders that hold very many files cost no more than others.
    """
    bytes_ = F.coalesce(F.col(size), F.lit(0))
    placed = files.groupBy(store, folder, content).agg(
        F.count("*").alias("files"), F.sum(bytes_).alias("bytes"), F.max(bytes_).alias("greatest")
    )
    below = placed.select(store, F.explode(folders_above(F.col(folder))).alias("folder"), content, "files", "bytes", "greatest")
    per_content = below.groupBy(store, "folder", content).agg(
        F.sum("files").alias("files"), F.sum("bytes").alias("bytes"), F.max("greatest").alias("greatest")
    )
    stored = F.when(F.col(content).isNull(), F.col("bytes")).otherwise(F.col("greatest"))
    return per_content.groupBy(store, "folder").agg(
        F.sum("files").alias("files"), F.sum("bytes").alias("bytes"), F.sum(stored).alias("stored_bytes")
    )
