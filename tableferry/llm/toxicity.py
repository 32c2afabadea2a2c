"""Severity of toxic language by ordinal regression.

Severity has ordered grades: 0 for harmless texts, then 1 to 3.  One set of
weights over the words of a text gives its position on a single scale, and a
threshold for each step between grades turns it into the chance of being above
that step (a cumulative-link model).  Their sum is the expected severity.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.batches import filter_texts, map_batches, read_table, save
from tableferry.llm.labelled import labelled_sample

GRADES = 3
# Labelled documents fitted on at most.
SAMPLE_ROWS = 8_000
# Features that are in fewer sample texts, or a smaller share of them, may come
# from one group of near copies and say nothing certain.
MIN_TEXTS = 5
MIN_SHARE = 0.002
# Standard errors by which a feature's share of toxic texts must stand out.
MIN_SCORE = 6.0
# Word beginnings stand for inflected and compound forms never seen in training.
STEM_LETTERS = (4, 5, 6, 7)
STEPS = 600
RATE = 0.1
DECAY = 1e-6
WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    """The distinct words and, marked with ^, word beginnings of a whole text."""
    words = set(WORD.findall((text or "").lower()))
    return words | {"^" + word[:size] for word in words for size in STEM_LETTERS if len(word) >= size}


class SeverityModel:
    """Weights shared by all grades, and a rising threshold for each."""

    def __init__(self, weights: dict[str, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds
        self.known = set(weights)

    def above(self, text: str | None) -> np.ndarray:
        """The chance of a severity of at least 1, 2 and 3."""
        position = sum(self.weights[feature] for feature in sorted(self.known & text_features(text)))
        return 1 / (1 + np.exp(np.clip(self.thresholds - position, -50, 50)))


def telling_features(sample: DataFrame) -> dict[str, float]:
    """Features that toxic texts hold clearly more or less often than others, and
    by how many standard errors.  ``sample`` has ``features`` and ``toxic``."""
    texts, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < texts:
        return {}
    share, least = toxic / texts, max(MIN_TEXTS, MIN_SHARE * texts)
    counts = sample.select(F.explode("features").alias("feature"), "toxic").groupBy("feature")
    score = (F.col("hits") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    best = (
        counts.agg(F.count("*").alias("n"), F.sum("toxic").alias("hits")).where(F.col("n") >= least)
        .select("feature", score.alias("score")).where(F.abs("score") >= MIN_SCORE)
        .orderBy(F.desc(F.abs("score")), "feature")
    )
    return {row.feature: row.score for row in best.collect()}


def fit_severity(features: dict[str, float], texts: list[set[str]], toxic: np.ndarray) -> SeverityModel:
    """Fit on the telling features that labelled texts hold and their toxic marks
    (0 or 1).

    Marks don't grade toxic texts, so these are graded by how many different
    features of toxic texts they hold, about a third of them each.  Without both toxic and
    harmless texts the model finds everything harmless.
    """
    if not features:
        return SeverityModel({}, np.full(GRADES, 50.0))
    # the features that texts hold, as pairs of a text's and a feature's number
    numbers = {feature: number for number, feature in enumerate(features)}
    pairs = [(row, numbers[feature]) for row, text in enumerate(texts) for feature in sorted(text & numbers.keys())]
    text_of, feature_of = np.array(pairs, np.int32).reshape(-1, 2).T.copy()
    telling = np.array(list(features.values())) > 0
    held = np.bincount(text_of, telling[feature_of], len(texts))
    steps = np.quantile(held[toxic == 1], np.arange(1, GRADES) / GRADES)
    grade = np.where(toxic == 1, 1 + np.searchsorted(steps, held, side="left"), 0)
    reached = (grade[:, None] >= np.arange(1, GRADES + 1)).astype(float)

    # thresholds are a first one and positive distances, so they keep their order
    values = np.concatenate([np.zeros(len(features)), [2.0], np.zeros(GRADES - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, thresholds = values[: len(features)], _thresholds(values[len(features) :])
        position = np.bincount(text_of, weights[feature_of], len(texts))[:, None] - thresholds
        above = 1 / (1 + np.exp(-np.clip(position, -50, 50)))
        # the likelihood of a grade is the difference of neighbouring chances
        bounds = np.column_stack([np.ones(len(grade)), above, np.zeros(len(grade))])
        rows = np.arange(len(grade))
        upper, lower = bounds[rows, grade], bounds[rows, grade + 1]
        chance = np.maximum(upper - lower, 1e-9)
        slopes = np.zeros_like(reached)
        has_upper, has_lower = grade > 0, grade < GRADES
        slopes[rows[has_upper], grade[has_upper] - 1] += (upper * (1 - upper) / chance)[has_upper]
        slopes[rows[has_lower], grade[has_lower]] -= (lower * (1 - lower) / chance)[has_lower]
        by_threshold = -slopes.mean(0)
        tails = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(feature_of, slopes.sum(1)[text_of], len(features)) / len(grade) - DECAY * weights,
            tails[:1],
            tails[1:] * np.exp(values[len(features) + 1 :]),
        ])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        values = values + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return SeverityModel(dict(zip(features, values.tolist())), _thresholds(values[len(features) :]))


def _thresholds(values: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([values[:1], np.exp(values[1:])]))


def train_severity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit on at most ``rows`` documents with a ``toxic`` mark in ``labels``."""

    def extract(text, toxic):
        return {"features": [list(text_features(t)) for t in text], "toxic": [int(mark > 0) for mark in toxic]}

    chosen = labelled_sample(documents.select("doc_id", "text"), labels, "toxic", rows).select("text", "toxic")
    sample = save(map_batches(chosen, extract, "features array<string>, toxic int"), "toxic-sample")
    features = telling_features(sample)
    known = F.array(*map(F.lit, features)).cast("array<string>")
    # in a fixed order, so that one sample gives one model
    held = sorted((sorted(row[0]), row[1]) for row in sample.select(F.array_intersect("features", known), "toxic").collect())
    return fit_severity(features, [set(found) for found, _ in held], np.array([mark for _, mark in held], int))


def rate_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``severity`` (expected, 0 to 3), ``grade`` (the nearest whole
    one) and ``toxic`` (likelier toxic than not) of every document.

    Null and empty texts hold no word and are rated like harmless ones.  Each
    row is rated alone, so null or repeated ids do no harm.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rate(doc_id, text):
        above = [shared.value.above(t) for t in text]
        severity = [float(a.sum()) for a in above]
        return {
            "doc_id": doc_id, "severity": severity,
            "grade": [round(s) for s in severity], "toxic": [bool(a[0] >= 0.5) for a in above],
        }

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(rows, rate, "doc_id long, severity double, grade int, toxic boolean")


def without_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents that aren't rated toxic, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return filter_texts(documents, lambda texts: [bool(shared.value.above(t)[0] < 0.5) for t in texts])


def rate_corpus(spark: SparkSession, source_root: str) -> DataFrame:
    """Rate the documents table with a model fitted on the labels table."""
    documents = read_table(spark, source_root, "documents")
    model = train_severity(documents, read_table(spark, source_root, "labels"))
    return rate_severity(documents, model)
