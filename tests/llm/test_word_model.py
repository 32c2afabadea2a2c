"""The word model: counts against a plain version, chances that add up to 1, and texts it never saw."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableferry.llm import word_model as model

SCHEMA = "doc_id bigint, text string, row string, word string, count string, ending string"


def _held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 == 2


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    words = ["Ä", "the", "The", "a\x1cb", *(f"w{i}" for i in range(300))]
    texts = [" ".join(draw.choices(words, k=draw.randrange(40))) for _ in range(200)]
    return [*enumerate(texts), (None, "the end"), (5, texts[5]), (5, texts[5]), (400, None), (401, " \n"), (402, "x" * 5000 + " the" * 50_000)]


def test_counts_and_base_scores_equal_a_plain_version(spark, rows, monkeypatch):
    # few common words, so that most counts are joined
    monkeypatch.setattr(model, "COMMON_WORDS", 100)
    documents = spark.createDataFrame([(i, t, "r", "w", "c", "e") for i, t in rows], SCHEMA).repartition(3)
    tokens = [(i, [*(t or "").encode().lower().split(), b""]) for i, t in rows]
    counts = Counter(w for i, words in tokens if not _held_out(i) for w in words)
    total, types = sum(counts.values()), len(counts)
    want = sorted(
        (str(i), _held_out(i), len(words), sum(w in counts for w in words), total, round(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words), 6))
        for i, words in tokens
    )
    found = model.score_texts(documents, model.train(documents)).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)


def test_chances_of_all_words_add_up_to_one(spark, rows, monkeypatch):
    monkeypatch.setattr(model, "FREQUENT_WORDS", 128)
    documents = spark.createDataFrame([(i, t, "r", "w", "c", "e") for i, t in rows], SCHEMA)
    fitted = model.train(documents)
    words = fitted.vocabulary
    assert len(words.words) == words.types and words.tokens == words.counts.sum()
    for before in ([b"the", b"w1"], [b"never", b"seen"], []):
        codes = words.codes([[*before, word] for word in words.words])
        context, classes, within = model._decisions(words, codes, np.arange(len(words.words)) * (len(before) + 1))
        last = slice(len(before), None, len(before) + 1)
        codes, context, classes, within = codes[last], context[last], classes[last], within[last]
        chances = np.exp(model.log_chances(fitted.weights, context)[np.arange(len(codes)), classes])
        frequent = codes < model.FREQUENT_WORDS
        inside = np.exp(model.log_chances(fitted.weights, within))[np.arange(len(codes)), codes % model.OUTCOMES]
        endings = np.maximum(classes - (model.OUTCOMES - model.ENDINGS), 0)
        chances *= np.where(frequent, inside, words.counts[codes] * words.share[endings])
        new = np.exp(model.log_chances(fitted.weights, context[:1]))[0, -model.ENDINGS :] @ words.new
        # outcomes of classes that no word has are all that may be missing
        assert 0.97 < chances.sum() + new <= 1.0001


def test_scores_of_texts_left_out_of_training(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    found = model.score_texts(documents, model.train(documents)).where("held_out")
    base, score, tokens, better = found.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens"), F.avg((F.col("score") > F.col("base_score")).cast("int"))).first()
    assert score / tokens > base / tokens + 0.4 and better > 0.98


def test_every_pair_of_context_symbols_has_its_feature():
    pairs = model.features(np.arange(model.SYMBOLS**2))
    assert (pairs > 0).all()
    # two contexts with one word in common still differ by their pair
    rare = model.SYMBOLS - 2
    contexts = np.array([rare * model.SYMBOLS + last for last in range(model.SYMBOLS)])
    assert len(set(model.features(contexts)[:, 3])) > 0.95 * model.SYMBOLS


def test_tasks_of_the_fit_share_few_table_rows(spark, rows):
    documents = spark.createDataFrame([(i, t, "r", "w", "c", "e") for i, t in rows], SCHEMA).repartition(5)
    vocabulary = model.train(documents).vocabulary
    decisions = model._count_decisions(spark, documents.select("text"), vocabulary)
    files = decisions.select("own", F.input_file_name().alias("file")).distinct().groupBy("own").agg(F.count("*").alias("n"))
    assert files.agg(F.max("n"), F.count("*") > 1000).first() == (1, True)
    # the sums put together from the tasks' pieces are those of all counted choices
    times = decisions.select(F.sum(F.aggregate("chosen.count", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0]
    summed = model._summed(decisions, None)
    assert summed[1:].sum() + summed[0].sum() == pytest.approx(model.FEATURES * times, rel=1e-4)


def test_empty_tables_and_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    untrained = model.train(empty)
    assert model.score_texts(empty, untrained).collect() == []
    row = model.score_texts(spark.createDataFrame([(1, "a b", "", "", "", "")], SCHEMA), untrained).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
