"""Quality scores by a factorisation machine.

A text is a sparse vector of hashed words, statistics of its structure and its
recorded size.  Each feature has a weight and a short vector; the product of two
features' vectors weighs their interaction.  The sum over all pairs equals half
of the squared sum less the sum of squares, so a text is scored in one pass over
its features.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.batches import map_batches, read_table
from tableferry.llm.labelled import labelled_sample

WORD_BUCKETS = 1 << 16
FACTORS = 8
EPOCHS = 8
BATCH = 200
RATE = 0.03
DECAY = 1e-4
# Labelled documents fitted on at most.
SAMPLE_ROWS = 6_000
# Good texts are the large majority; a score from here on counts as good.
GOOD_SCORE = 0.3
FOLDS = 5
SYMBOL = re.compile(r"[#*$%&|<>]")
STATISTICS = 10


def text_vector(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: statistics first, then hashed words, whose
    values have length 1 together, so that long and short texts compare."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    size, total = max(len(text), 1), max(len(words), 1)
    lines = text.split("\n")
    statistics = [
        1.0,
        math.log1p(len(words)) / 10,
        math.log1p(len(text) if n_chars is None else max(n_chars, 0)) / 10,
        len(counts) / total,
        len(counts) / math.sqrt(total) / 10,
        sum(map(str.isupper, counts)) / max(len(counts), 1),
        min(10 * len(SYMBOL.findall(text)) / size, 2.0),
        sum(map(len, counts)) / max(len(counts), 1) / 10,
        len(set(lines)) / len(lines),
        max(counts.values(), default=0) / total,
    ]
    buckets = np.fromiter((xxhash.xxh3_64_intdigest(w.lower()) % WORD_BUCKETS for w in counts), np.int64, len(counts))
    weights = np.sqrt(np.fromiter(counts.values(), float, len(counts)))
    weights /= max(math.sqrt(float(weights @ weights)), 1e-9)
    return np.concatenate([np.arange(STATISTICS), STATISTICS + buckets]), np.concatenate([statistics, weights])


class FactorisationMachine:
    def __init__(self, weights: np.ndarray, factors: np.ndarray):
        self.weights, self.factors = weights, factors

    def score(self, features: np.ndarray, values: np.ndarray) -> float:
        """The chance that a text is good."""
        parts = self.factors[features] * values[:, None]
        pairs = (np.square(parts.sum(0)) - np.square(parts).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.weights[features] @ values + pairs, -50, 50))))


def fit(vectors: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Fit by stochastic gradient descent with rates per feature (Adagrad).

    Both labels weigh the same in total, so that the rare one counts.  Without
    rows every text scores one half.
    """
    random = np.random.default_rng(seed)
    count = STATISTICS + WORD_BUCKETS
    weights, factors = np.zeros(count), random.normal(0, 0.02, (count, FACTORS))
    seen = np.full((count, FACTORS + 1), 1e-6)
    importance = np.where(good == 1, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9)) if len(good) else good
    for _ in range(EPOCHS if len(good) else 0):
        order = random.permutation(len(good))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            features = np.concatenate([vectors[r][0] for r in rows])
            values = np.concatenate([vectors[r][1] for r in rows])
            sizes = [len(vectors[r][0]) for r in rows]
            starts = np.cumsum([0, *sizes[:-1]])
            parts = factors[features] * values[:, None]
            sums = np.add.reduceat(parts, starts)
            pairs = (np.square(sums) - np.add.reduceat(np.square(parts), starts)).sum(1) / 2
            raw = np.add.reduceat(weights[features] * values, starts) + pairs
            error = (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - good[rows]) * importance[rows] / len(rows)
            spread = np.repeat(error, sizes) * values
            slopes = np.column_stack([spread, spread[:, None] * (np.repeat(sums, sizes, axis=0) - parts)])
            own, place = np.unique(features, return_inverse=True)
            gradient = np.zeros((len(own), FACTORS + 1))
            np.add.at(gradient, place, slopes)
            gradient += DECAY * np.column_stack([weights[own], factors[own]])
            seen[own] += np.square(gradient)
            step = RATE * gradient / np.sqrt(seen[own])
            weights[own] -= step[:, 0]
            factors[own] -= step[:, 1:]
    return FactorisationMachine(weights, factors)


def _fold(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def _inputs(documents: DataFrame) -> DataFrame:
    recorded = F.col("n_chars").cast("long") if "n_chars" in documents.columns else F.lit(None).cast("long")
    return documents.select("doc_id", "text", recorded.alias("n_chars"))


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` documents with a ``quality`` mark (0 or 1) in
    ``labels``, leaving out the held-out fifth of the ids."""

    def extract(text, n_chars, quality):
        vectors = [text_vector(t, n) for t, n in zip(text, n_chars)]
        return {
            "features": [f.astype("<i4").tobytes() for f, _ in vectors],
            "values": [v.astype("<f4").tobytes() for _, v in vectors],
            "quality": quality,
        }

    sample = labelled_sample(_inputs(documents), labels, "quality", rows, usable=_fold(F.col("doc_id")) != 0)
    found = map_batches(sample.drop("doc_id"), extract, "features binary, values binary, quality int").collect()
    # in a fixed order, so that one sample gives one model
    found.sort(key=lambda row: (bytes(row["values"][:64]), bytes(row.features[:96]), row.quality))
    vectors = [(np.frombuffer(r.features, "<i4"), np.frombuffer(r["values"], "<f4").astype(float)) for r in found]
    return fit(vectors, np.array([r.quality for r in found], float))


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id``, ``held_out`` (never trained on), ``score`` (0 to 1) and
    ``predicted`` (1: good) of every document.

    Null and empty texts are scored by their statistics; rows without an id are
    held out.  Each row is scored alone, so repeated ids do no harm.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(doc_id, text, n_chars):
        return {"doc_id": doc_id, "score": [shared.value.score(*text_vector(t, n)) for t, n in zip(text, n_chars)]}

    rows = _inputs(documents).withColumn("doc_id", F.col("doc_id").cast("long"))
    return map_batches(rows, score, "doc_id long, score double").select(
        "doc_id",
        F.coalesce(_fold(F.col("doc_id")) == 0, F.lit(True)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def score_corpus(spark: SparkSession, source_root: str) -> DataFrame:
    """Score the documents table with a model fitted on the labels table."""
    documents = read_table(spark, source_root, "documents")
    return score_quality(documents, train_quality(documents, read_table(spark, source_root, "labels")))
