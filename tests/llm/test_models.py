"""Models trained on labelled data: accuracy on rows they never saw."""

import base64
import math
import random
import tracemalloc

import numpy as np
import pytest

from tableferry.llm import compression, page_text, quality_model, toxicity
from tableferry.llm.page_samples import labelled_pages


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [(None, None, "x"), (1, "", "x"), (1, "", "x"), (2, "word " * 50_000, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_quality_on_held_out_documents(tables, odd_rows):
    documents, labels = tables
    model = quality_model.train_quality(documents, labels)
    rows = quality_model.score_quality(documents, model).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(odd_rows, model).collect())
    untrained = quality_model.train_quality(documents, labels.limit(0))
    assert quality_model.score_quality(odd_rows, untrained).count() == 4


def test_bands_tell_short_low_grade_texts_from_good_ones(tables):
    documents, labels = tables
    short = documents.where("octet_length(text) < 2000").join(labels.select("doc_id", "quality"), "doc_id")
    rated = compression.screen(short).where("not base_failed").join(short.select("doc_id", "quality"), "doc_id")
    found = {(r.quality, r.kept): r["count"] for r in rated.groupBy("quality", "kept").count().collect()}
    assert found.get((1, False), 0) == 0
    assert found[0, False] > 0.35 * (found[0, False] + found[0, True])


def test_encoded_data_inside_or_after_a_good_text_is_found(spark, tables):
    documents, labels = tables
    good = documents.join(labels.where("quality = 1"), "doc_id", "left_semi").where("octet_length(text) between 12000 and 16000")
    text = good.orderBy("doc_id").first().text
    # random bytes made up for the test, as a file pasted into a page would look
    block = base64.encodebytes(random.Random(1).randbytes(1900)).decode()
    middle = text.index(" ", 6000)
    texts = [text, f"{text[:middle]}\n{block}{text[middle:]}", f"{text}\n{block}"]
    rated = compression.screen(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.kept for r in rated.orderBy("doc_id").collect()] == [True, False, False]


def test_toxicity_on_documents_left_out_of_training(tables, odd_rows):
    documents, labels = tables
    model = toxicity.train_severity(documents, labels.where("doc_id % 3 > 0"))
    rows = toxicity.rate_severity(documents, model).join(labels.where("doc_id % 3 = 0").withColumnRenamed("toxic", "marked"), "doc_id").collect()
    toxic = [r for r in rows if r.marked]
    # about one in eight toxic marks here is on a text without any telling word
    assert sum(r.toxic for r in toxic) > 0.8 * len(toxic)
    assert sum(r.toxic for r in rows if not r.marked) < 0.01 * len(rows)
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    assert not any(r.toxic for r in toxicity.rate_severity(odd_rows, model).collect())
    assert toxicity.without_toxic(odd_rows, toxicity.train_severity(documents, labels.limit(0))).count() == 4


def test_severity_fit_needs_memory_for_held_features_only():
    chooser = random.Random(4)
    names = [f"w{i}" for i in range(5000)]
    texts = [set(chooser.sample(names[:2500] if i % 2 else names[2500:], 5)) for i in range(8000)]
    toxic = np.arange(8000) % 2
    scores = {name: 9.0 if i < 2500 else -9.0 for i, name in enumerate(names)}
    tracemalloc.start()
    model = toxicity.fit_severity(scores, texts, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # a table of all texts by all features would take 160 MB
    assert peak < 30 << 20
    for text, mark in zip(texts[:100], toxic):
        position = sum(model.weights[name] for name in text)
        above = [1 / (1 + math.exp(t - position)) for t in model.thresholds]
        assert (above[0] >= 0.5) == bool(mark)


def test_every_telling_feature_is_used(spark):
    rows = [([f"w{i}" for i in range(400)], 1), (["calm"], 0)] * 50
    found = toxicity.telling_features(spark.createDataFrame(rows, "features array<string>, toxic int"))
    assert set(found) == {"calm", *(f"w{i}" for i in range(400))}


def test_beliefs_equal_a_sum_over_all_assignments():
    from itertools import product

    model = page_text.default_model()
    elements, _ = page_text.read_page("<body><nav><a href=/>x</a></nav><article><h1>A</h1><p>Some text here</p></article>")
    unary = [sum(model.weights.get(f, 0) for f in e.features) for e in elements]
    mass = [[0.0, 0.0] for _ in elements]
    for states in product((0, 1), repeat=len(elements)):
        score = sum(u * s for u, s in zip(unary, states))
        score += sum(model.pair[states[e.parent]][s] for e, s in zip(elements[1:], states[1:]))
        for i, s in enumerate(states):
            mass[i][s] += math.exp(score)
    assert model.beliefs(elements)[0] == pytest.approx([math.log(m[1] / m[0]) for m in mass])


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class=ad>Buy this now</div><article><h1>Tides &amp; boats</h1><p>The <b>harbour was\n quiet</b> this morning, "
        "and nobody had come.<p>Later it rained.</p><div class=comments><p>Nice text!</p></div></article>"
        "<footer>&copy; Someone</footer></body></html>"
    )
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (2, None, ""), (None, "u", "<p")], "page_id long, url string, html string")
    found = [r.text for r in page_text.extract_main_text(rows).orderBy("n_chars").collect()]
    assert found[-1] == "Tides & boats\nThe harbour was quiet this morning, and nobody had come.\nLater it rained."
    assert found[:2] == ["", ""]


@pytest.mark.parametrize("start", ["<body>", "", "<noscript><link href=x></noscript><body class=page>"])
def test_main_text_of_a_page_without_the_end_of_its_head(start):
    text = "The harbour was quiet this morning, and nobody had come to look at the boats."
    page = f"<html><head><title>T</title>{start}<nav><a href=/>Home</a></nav><article><h1>Tides</h1><p>{text}</p><p>{text}</p></article>"
    assert page_text.default_model().main_text(page) == f"Tides\n{text}\n{text}"
    assert page_text.read_page(f"<head><title>Tides</title>{text}")[1] == [(0, text)]
    assert page_text.read_page("<head><title>Tides</title><template><p>Part</p></template></head>")[1] == []


def test_skipped_elements_neither_end_nor_swallow_a_block():
    parts = ["Boats<svg /> left", "<svg viewBox=x><path d=y /><text>no</text></svg> early", "<script>var a = '<p>';</script> today"]
    assert page_text.read_page(f"<body><p>{''.join(parts)}</p><p>Rain<math/></p>")[1] == [(2, "Boats left early today"), (3, "Rain")]


def test_names_behind_a_long_list_of_classes_are_read():
    elements, _ = page_text.read_page(f"<div class='{'px-4 ' * 100}comments'>Nice</div>")
    assert elements[1].names == ["px", "comments"]


def test_main_text_model_on_layouts_left_out_of_training():
    pages = labelled_pages()
    model = page_text.train([p for i, p in enumerate(pages) if i % 4])
    right = total = 0
    for page in pages[::4]:
        elements, blocks = page_text.read_page(page)
        beliefs = model.beliefs(elements)[0]
        right += sum((beliefs[e] > 0) == bool(elements[e].main) for e, _ in blocks)
        total += len(blocks)
    assert right > 0.9 * total
