"""Ranked search against scores computed one by one, on texts made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, item string, score string, term string, id string"


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(documents, items, top=10):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in documents if _terms(text)]
    total, size = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in counted:
            m = 10 + 90 * sum(counts.values()) * total // size
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in set(_terms(text)) if counts[t]
            )
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(3)
    words = [f"w{int(draw.paretovariate(0.6)) % 3000}" for _ in range(20_000)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 30, 300]))) for _ in range(700)]
    odd = [None, "", " -_-\x1c\n", "Ünïcode,Ü x²", "ÜNÏCODE", "The the THE. the\x00the", "w1 " * 60_000 + "rare", "rare rare"]
    return list(enumerate(texts + odd + ["copy of w5 one w7 text"] * 40))


@pytest.fixture(scope="module")
def items(corpus):
    draw = random.Random(4)
    texts = [" ".join(draw.sample(corpus[i][1].split(), 3)) for i in range(0, 600, 40)]
    return list(enumerate(texts + [None, "", "?!", "unknown words", "RARE", "ünïcode the", "copy text w5", "the the"]))


def test_search_equals_scoring_every_document(spark, corpus, items):
    documents = spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in corpus], SCHEMA).repartition(3)
    found = search.search(search.build_index(documents), documents, spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(tuple(r) for r in found.collect()) == _brute_force(corpus, items)


def test_items_in_several_parts_repeated_rows_and_empty_tables(spark, corpus, items, monkeypatch):
    monkeypatch.setattr(search, "ITEM_CHARACTERS", 200)
    documents = spark.createDataFrame(corpus[:100] + [(None, "w1 alone"), (5, "w1 alone"), (5, "w1 alone")], "doc_id bigint, text string")
    rows = spark.createDataFrame(items + items[:3], "item_id bigint, text string")
    index = search.build_index(documents)
    found = search.search(index, documents, rows, top=5)
    assert sorted(tuple(r) for r in found.collect()) == _brute_force(corpus[:100] + [(10**6, "w1 alone"), (5, "w1 alone"), (5, "w1 alone")], items, 5)
    alone = search.search(index, documents, spark.createDataFrame([("x", "alone")], "item_id string, text string"))
    assert [r.doc_id for r in alone.orderBy("rank").collect()] == [None, 5, 5]
    assert search.search(index, documents, rows.limit(0)).collect() == []
    empty = documents.limit(0)
    assert search.search(search.build_index(empty), empty, rows).collect() == []


def test_bounds_are_never_below_scores(corpus):
    texts = [t for _, t in corpus if search.terms_of(t)][:300]
    holding = Counter(t for text in texts for t in set(search.terms_of(text)))
    items = search.Items([texts[3], texts[200], "w1 w2"], holding, len(texts), sum(len(search.terms_of(t)) for t in texts))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    close = total = 0
    for part in search._build(iter([batch])):
        for row in part.to_pylist():
            if row["part"] == "blocks":
                ids = np.frombuffer(row["doc_ids"], "<i8")
                bounds = items.bounds(row["bits"], np.frombuffer(row["lengths"], "<i8"), row["slices"])
                scores = items.scores([texts[i] for i in ids])
                assert (bounds >= scores).all()
                close, total = close + (bounds <= 1.3 * scores + 1).sum(), total + bounds.size
    assert close > 0.8 * total
