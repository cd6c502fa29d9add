"""Ranked search and spelling variants against plain Python over small tables. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from assayframe.llm import search, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_search(docs, items, most):
    """Scores every document for every item."""
    held = [terms(text) for _, text in docs]
    n, length = sum(map(bool, held)), sum(c.total() for c in held)
    df = Counter(w for c in held for w in c)
    wanted = {}
    for item, text in dict.fromkeys(items):
        wanted.setdefault(item, Counter()).update(terms(text))
    for item, asked in wanted.items():
        scores = []
        for (doc, _), c in zip(docs, held):
            score = 0
            for w in asked.keys() & c.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                m = 100 - 75 + (75 * c.total() * n) // length
                score += asked[w] * weight * ((1_000_000_000 * c[w]) // (1000 * c[w] + 8 * m))
            if score:
                scores.append((-score, doc is None, doc))
        yield from ((item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:most]))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    common = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(20_000)]
    docs = [" ".join(rng.choices(common, k=rng.randrange(1, 150))) for _ in range(400)]
    docs += [docs[7]] * 40 + [None, "", " \n.,", "W1 w2 W3 " * 20_000, "Ä ß É ä", "w5"]
    items = [(f"i{k}", " ".join(rng.choices(common, k=rng.randrange(1, 40)))) for k in range(30)]
    items += [items[0], ("i1", "w5 w6"), ("none", None), ("marks", "..."), ("new", "neverseen"), (None, "w1 w1 Ä"), ("copy", docs[7])]
    return docs, items


@pytest.mark.parametrize("per_pass", [1000, 7])
def test_search(spark, corpus, per_pass):
    texts, items = corpus
    docs = [(None if k == 5 else k, text) for k, text in enumerate(texts)]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id bigint, text string, item_id string, score int").repartition(5)
    asked = spark.createDataFrame([(*i, "clash") for i in items], "item_id string, text string, doc_id string")
    found = [tuple(r) for r in search.search(table, asked, 10, per_pass).collect()]
    order = lambda r: (r[0] or "", r[1])
    assert sorted(found, key=order) == sorted(plain_search(docs, items, 10), key=order)


def test_search_scores_few_documents_exactly(spark, corpus, monkeypatch):
    import pyarrow as pa

    texts, items = corpus
    asked = search.Queries(pa.table({"item_id": ["a"], "terms": pa.array([[1, 2, 3]], pa.list_(pa.int64()))}))
    places = search.np.arange(0, 3003, 3)
    tokens = search.np.tile(search.np.array([1, 9, 9], search.np.uint64), 1000)
    tokens[:6] = [1, 2, 3, 1, 2, 9]
    scores = search.Scores(asked, search.np.array([10, 500, 900]), 1000, 3000, places, tokens)
    exact = scores.exact(0, search.np.arange(1000))
    assert (scores.bounds[:, 0] >= exact).all()
    assert list(search.np.argsort(-scores.bounds[:, 0], kind="stable")[:2]) == [0, 1]


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    columns = ["item_id", "rank", "doc_id", "score"]
    for found in (search.search(docs.limit(0), items), search.search(docs, items.limit(0))):
        assert found.columns == columns and found.count() == 0


def plain_variants(counts):
    """Compares all words with each other."""

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    forms = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 5 * n else None, len(others))
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        yield word, form, root, counts[word], n_near, counts[form] if form else None


@pytest.mark.parametrize("blocks_per_pass", [2**21, 50])
def test_spelling_variants(spark, monkeypatch, blocks_per_pass):
    monkeypatch.setattr(spelling.neighbours, "__defaults__", (blocks_per_pass,))
    rng = random.Random(4)
    counts = {"".join(rng.choices("abcé", k=rng.randrange(6, 9))): rng.choice([5, 6, 25, 30, 150, 5000]) for _ in range(500)}
    counts |= {"letter": 5, "leter": 30, "lettters": 9, "straße": 700, "strasse": 5, "a" * 3000: 5, "a" * 2999: 25, "b" * 2998: 5, "😀 face": 5, "😃 face": 50}
    table = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n bigint, near string")
    found = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    assert sorted(found) == sorted(plain_variants(counts))
    assert any(form and form != root for _, form, root, *_ in found)


def test_vocabulary(spark):
    texts = [None, "", "1 2 3", *["Straße STRASSE wordy-Éclair_éclair short x²y"] * 5, "Straße " * 4]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id bigint, text string, word string")
    words = spelling.vocabulary(spelling.letter_runs(docs))
    assert sorted(map(tuple, words.collect())) == [("strasse", 5), ("straße", 9), ("Éclair".replace("C", "c"), 5), ("éclair", 5)]
    assert spelling.spelling_variants(words.limit(0)).count() == 0
