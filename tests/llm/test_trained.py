"""Classifiers by held-out accuracy and exactness of their search. All texts and labels are made up."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from assayframe.llm import quality, toxicity

SCHEMA = "doc_id bigint, text string, score double"


def sentence(rng, n):
    return " ".join(f"{a}{b}" for a, b in zip(rng.choices("ba do ki mu re".split(), k=n), rng.choices("la so ti".split(), k=n)))


@pytest.fixture(scope="module")
def tables(spark):
    rng, docs, labels = random.Random(1), [], []
    for k in range(900):
        bad, toxic = rng.random() < 0.3, rng.random() < 0.3
        words = sentence(rng, rng.randrange(20, 80)).split()
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["grumpf", "zonk", "Zonk", "blargh"]))
        docs.append((k, (" | " if bad else " ").join(words), 0.0))
        labels.append((k, int(not bad), int(toxic)))
    docs += [(1000, None, 0.0), (1001, "", 0.0), (1001, "", 0.0), (None, "badla ###", 0.0), (1002, "ba " * 50_000, 0.0)]
    labels += [(5, None, None), (6, 0, 0), (6, 1, 1), (None, 1, 1), (7777, 1, 0)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), labels[:900]


@pytest.mark.parametrize("classify, place, least", [(quality.quality, 1, 0.97), (toxicity.toxicity, 2, 0.97)])
def test_held_out_accuracy(tables, classify, place, least):
    docs, labels, truth = tables
    rows = classify(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    found = {r["doc_id"]: r for r in rows}
    tested = [t for t in truth if zlib.crc32(str(t[0]).encode()) % 3 == 1]
    assert {t[0] for t in tested} == {r["doc_id"] for r in rows if r["held_out"] and r["doc_id"] < 900}
    assert np.mean([found[t[0]]["predicted"] == t[place] for t in tested]) >= least


@pytest.mark.parametrize("module", [quality, toxicity])
def test_without_labels_or_documents(spark, tables, module):
    docs, labels, _ = tables
    classify = getattr(module, module.__name__.rpartition(".")[2])
    assert all(0 <= r["score"] <= 1 for r in classify(docs.limit(5), labels.limit(0)).collect())
    assert classify(docs.limit(0), labels).count() == 0


def test_filters_keep_columns(tables):
    docs, labels, _ = tables
    for kept in (quality.keep_good(docs, labels), toxicity.drop_toxic(docs, labels)):
        assert kept.columns == docs.columns and 500 < kept.count() < 850


def test_copies_of_toxic_texts_without_telling_terms(spark, tables):
    docs, labels, _ = tables
    ids = [k for k in range(2000, 2030) if zlib.crc32(str(k).encode()) % 3 != 1][:8]
    rare = [(k, " ".join(f"rare{k}x{i}" for i in range(30)), 0.0) for k in ids]  # made up; each word is in one labelled text only
    copies = [(k + 1000, text, 0.0) for k, text, _ in rare]
    labels = labels.union(spark.createDataFrame([(k, 1, 1) for k in ids], labels.schema))
    found = toxicity.toxicity(docs.union(spark.createDataFrame(rare + copies, SCHEMA)), labels).filter("doc_id >= 3000").collect()
    assert len(found) == 8
    for r in found:
        assert r["predicted"] == 1 and r["evidence"][0]["doc_id"] == r["doc_id"] - 1000


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(2)
    draw = lambda: (np.sort(rng.choice(12, rng.integers(1, 5), replace=False)), None)
    found = [(t, rng.integers(1, 4, len(t))) for t, _ in (draw() for _ in range(900))]
    index = toxicity.Examples(found, rng.integers(0, 2, 900), list(range(900)), rng.uniform(1, 5, 12))
    dense = np.zeros((900, 12))
    for row, (terms, counts) in zip(dense, found):
        row[terms] = index.weights(terms, counts)
    for terms, counts in found[:60]:
        query = np.zeros(12)
        query[terms] = index.weights(terms, counts)
        cosines = np.sort(dense @ query)[::-1]
        near = index.nearest(terms, index.weights(terms, counts))
        expected = cosines[cosines >= cosines[toxicity.NEIGHBOURS - 1] - 1e-9]
        assert np.allclose(np.repeat([c for c, _ in near], [index.size[k] for _, k in near]), expected)


def test_memory_of_a_batch_is_bounded():
    texts = pa.array([" ".join(f"w{(k * 7 + j) % 5000}" for j in range(300)) for k in range(3000)] * 4)
    terms = toxicity.Terms([], np.zeros(0, np.uint64))
    steps = [
        lambda: len(quality.pooled(texts, np.ones((quality.BUCKETS, quality.DIMS), np.float32))),
        lambda: sum(1 for _ in terms.counts(texts)),
    ]
    for step in steps:
        tracemalloc.start()
        try:
            assert step() == len(texts)
            assert tracemalloc.get_traced_memory()[1] < 80e6
        finally:
            tracemalloc.stop()
