"""Token counts of a corpus for every context limit, from one histogram.

Documents are grouped by their exact encoded length.  What a corpus holds, how
long its documents are and what remains if each is cut at some limit then
follows from sums over the longer lengths, without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry.llm.batches import map_batches, read_table, save
from tableferry.llm.tokens import text_encoder, tokenizer_path

# Lengths summed together before the sums of whole ranges are added up.
RANGE = 4096


def token_lengths(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``length``, the tokens of its whole text (0 if null)."""
    path = tokenizer or tokenizer_path()

    def count(doc_id, text):
        return {"doc_id": doc_id, "length": [len(ids) // 4 for ids in text_encoder(path).encode(t or "" for t in text)]}

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), count, "doc_id long, length long")


def length_profile(lengths: DataFrame) -> DataFrame:
    """What each context limit keeps, one row for each length that occurs.

    ``length``; ``documents`` of that length; ``documents_longer`` and
    ``tokens_longer``: those above it; ``tokens_up_to``: all tokens of documents
    that fit; ``truncated_tokens``: all tokens left if every document is cut at
    this length; ``quantile``: the share of documents that fit.  A limit between
    two lengths ``a`` and ``b`` keeps ``tokens_up_to + limit * documents_longer``
    of row ``a``.  An empty table has no rows.
    """
    # saved, since the steps below read it three times and texts should be encoded once
    histogram = save(lengths.groupBy("length").agg(F.count("*").alias("documents")), "lengths")
    histogram = histogram.withColumn("range", F.floor(F.col("length") / RANGE))
    tokens = F.col("length") * F.col("documents")
    # ranges are few (the longest document by RANGE), so their sums fit one task
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = histogram.groupBy("range").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    ranges = ranges.select(
        "range",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
    )
    totals = histogram.agg(F.sum("documents").alias("d_all"), F.sum(tokens).alias("t_all"))
    longer = Window.partitionBy("range").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    profile = histogram.join(ranges, "range").select(
        "length",
        "documents",
        (F.col("d_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("documents_longer"),
        (F.col("t_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))).alias("tokens_longer"),
    )
    fitting = F.col("t_all") - F.col("tokens_longer")
    return profile.join(F.broadcast(totals)).select(
        "length",
        "documents",
        "documents_longer",
        "tokens_longer",
        fitting.alias("tokens_up_to"),
        (fitting + F.col("length") * F.col("documents_longer")).alias("truncated_tokens"),
        (1 - F.col("documents_longer") / F.col("d_all")).alias("quantile"),
    )


def profile_corpus(spark: SparkSession, source_root: str) -> DataFrame:
    """Profile the token lengths of the documents table."""
    return length_profile(token_lengths(read_table(spark, source_root, "documents")))
