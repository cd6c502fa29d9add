"""Document operators against plain Python over small tables with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayframe.llm import decontaminate, fingerprints, licenses, near_duplicates, sharding

SCHEMA = "doc_id bigint, text string, word string, n bigint"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def table(spark, texts):
    """Documents with columns whose names clash with those that operators use inside."""
    return spark.createDataFrame([(k, t, "clash", 1) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    some = [prose(rng, rng.randrange(1, 200)) for _ in range(40)]
    return [*some, None, "", "  \n..!", "Ä ß É", "a", "x " * 30_000, some[3], some[3].upper(), some[4] + " tail"]


def test_contamination(spark, texts):
    rng = random.Random(6)
    long, short = prose(rng, 30), "only four words here"
    items = [("a", long), ("b", short), ("c", None), ("d", "..."), ("a,b", long[: len(long) // 2]), ("b", short)]
    bench = spark.createDataFrame(items, "item_id string, text string")
    docs = [*texts, long, f"{prose(rng, 300)} {' '.join(long.split()[4:17])} x", f"{short} {short} ONLY four, words here", " ".join(long.split()[:12])]
    expected = []
    for k, text in enumerate(docs):
        w, hit, items_found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(13, len(p))
            grams = {tuple(p[i : i + size]) for i in range(len(p) - size + 1)} if p else set()
            for i in range(len(w)):
                if size and tuple(w[i : i + size]) in grams:
                    hit |= set(range(i, i + size))
                    items_found.add(item)
        listed = hashlib.sha256(",".join(sorted(items_found)).encode()).hexdigest()
        expected.append((k, len(w), len(hit), len(items_found), listed, bool(hit) and 20 * len(hit) >= len(w)))
    assert sum(e[5] for e in expected) >= 2
    assert sorted(map(tuple, decontaminate.contamination(table(spark, docs), bench).collect())) == expected
    kept = decontaminate.drop_contaminated(table(spark, docs), bench)
    assert kept.columns == ["doc_id", "text", "word", "n"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [e[0] for e in expected if not e[5]]


def test_contamination_without_rows(spark, texts):
    none = spark.createDataFrame([], "item_id string, text string")
    assert not any(r["n_hit"] for r in decontaminate.contamination(table(spark, texts), none).collect())
    assert decontaminate.contamination(table(spark, []), none).count() == 0


def test_row_shards(spark, texts):
    docs = table(spark, texts * 20)
    rows = sharding.shuffled_shards(docs, 16).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in enumerate(texts * 20)
    )
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(16)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffled_shards(table(spark, [])).count() == 0


def test_row_shuffle_is_uniform(spark):
    docs = spark.range(1600).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    shard = {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.shuffled_shards(docs, 16).collect()}
    together = sum(shard[k][0] == shard[k + 1][0] for k in range(1599))
    assert 60 < together < 145  # 100 are expected
    first_half = sum(slot < 50 for k, (_, slot) in shard.items() if k < 800)
    assert 340 < first_half < 460  # 400 are expected


def test_communication_matrix():
    matrix = sharding.communication_matrix([5, 0, 7, 3], [4, 4, 4, 3], seed=3)
    assert [sum(r) for r in matrix] == [5, 0, 7, 3] and [sum(c) for c in zip(*matrix)] == [4, 4, 4, 3]


def test_fingerprints(spark, texts):
    out = {r["doc_id"]: r for r in fingerprints.document_fingerprints(table(spark, texts)).collect()}
    assert [out[k]["n_chars"] for k in range(len(texts))] == [len(t or "") for t in texts]
    assert out[3]["fingerprint"] == out[46]["fingerprint"]
    pairs = spark.createDataFrame([(texts[0], texts[0]), (texts[4], texts[48]), (texts[0], texts[1]), (None, "")], "a string, b string")
    near = [r[0] for r in pairs.select(fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))).collect()]
    assert near[0] == near[3] == 1 and near[1] > 0.8 and near[2] < 0.1


def test_every_text_has_an_anchor(spark):
    rng = random.Random(4)
    rows = spark.createDataFrame([(prose(rng, 6),) for _ in range(60)], "a string").select(F.size(fingerprints.anchors("a")), fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("a")))
    assert all(tuple(r) == (1, 1.0) for r in rows.collect())


def test_anchors_depend_on_their_own_words(spark):
    rng = random.Random(8)
    shared = prose(rng, 60)
    left, right = f"{prose(rng, 20)} {shared} {prose(rng, 9)}", f"{prose(rng, 33)} {shared}"
    rows = spark.createDataFrame([(left, right)], "a string, b string").select(fingerprints.anchors("a").alias("a"), fingerprints.anchors("b").alias("b")).first()
    inside = [{(x["hash"], x["pos"] - start) for x in rows[c] if start <= x["pos"] <= start + 60 - fingerprints.K} for c, start in (("a", 20), ("b", 33))]
    assert inside[0] == inside[1] and len(inside[0]) > 10
    found = fingerprints.shared_passages(table(spark, [left]), table(spark, [right])).orderBy(F.desc("anchors")).first()
    assert found["shift"] == 13 and found["start"] >= 20 and found["stop"] <= 80 and found["anchors"] == len(inside[0])


def closed_syncmers(w):
    """Runs of six words whose smallest inner pair, by Spark's hash, is the first or last; ``w`` holds (word, pair hash)."""
    runs = range(len(w) - fingerprints.K + 1)
    inner = {i: [h for _, h in w[i : i + fingerprints.K - 1]] for i in runs}
    return [i for i in runs if min(inner[i]) in (inner[i][0], inner[i][-1])]


def test_fingerprints_hold_every_anchor(spark):
    text = prose(random.Random(12), 3000, 10**6)
    pairs = spark.createDataFrame([(i, *p) for i, p in enumerate(zip(text.split(), [*text.split()[1:], ""]))], "i int, a string, b string")
    hashed = [(r["a"], r["h"]) for r in pairs.select("i", "a", F.xxhash64("a", "b").alias("h")).orderBy("i").collect()]
    expected = closed_syncmers(hashed)
    found = spark.createDataFrame([(text,)], "t string").select(fingerprints.anchors("t")["pos"], fingerprints.fingerprint("t"), fingerprints.written(fingerprints.fingerprint("t"))).first()
    assert found[0] == expected and len(expected) > 1000
    assert found[2] == "".join(f"{h % 2**32:08X}" for h in found[1]) and len(found[1]) == len(expected)


def test_likeness_needs_anchors_in_the_same_places(spark):
    rng = random.Random(13)
    parts = [prose(rng, 12, 10**6) for _ in range(40)]
    rows = [(" ".join(parts), " ".join(parts[:20] + [prose(rng, 240, 10**6)])), (" ".join(parts), " ".join(w for p in parts for w in [p, "gap"]))]
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))).collect()]
    assert 0.2 < near[0] < 0.45  # half of the anchors are in both: a third of all
    assert near[1] < 0.6


def test_licenses(spark, texts):
    notice = "Licensed under the Apache License, Version 2.0."
    docs = [*texts, "MIT license, mit-License: mit\nlicense", notice, "the General public license", "mit mit license license", f"a {notice} mit license {notice}"]
    out = {r["doc_id"]: r for r in licenses.license_labels(table(spark, docs)).collect()}
    assert len(out) == len(docs)
    for k, text in enumerate(docs):
        w = words(text)
        places = sorted((i, label) for p, label in licenses.PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split())
        starts = [i for i, _ in places]
        r = out[k]
        assert (r["n_words"], r["n_base"]) == (len(w), len(places))
        assert (r["first_word"], r["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(filter(None, r["labels"].split(",")))
        assert 0 <= r["score"] <= 1
    changed = "this program is free software; you can now redistribute it and/or modify it under terms of the GNU General Public License"
    assert [r["labels"] for r in licenses.license_labels(table(spark, [changed])).collect()] == ["gpl"]


def test_creative_commons_licenses(spark):
    docs = [f"text Licensed under {the}CC {name} 4.0. more" for the in ("", "the ") for name in ("BY", "BY-SA", "BY-NC")]
    out = {r["doc_id"]: r["labels"] for r in licenses.license_labels(table(spark, docs)).collect()}
    assert [out[k] for k in range(6)] == ["cc-by", "cc-by-sa", "cc-by-nc"] * 2


def test_notices_next_to_stray_words(spark):
    notice = "you may not use this file except in compliance with the License"
    docs = [notice, f"{notice}. The license the license", f"the license the license {notice} with the license", "the license " * 50, "GNU Lesser General Public License", "licensed under CC BY-NC-SA 4.0"]
    rows = {r["doc_id"]: r for r in licenses.license_labels(table(spark, docs)).collect()}
    assert [rows[k]["labels"] for k in range(6)] == ["apache", "apache", "apache", "", "gpl,lgpl", "cc-by-nc-sa"]
    assert licenses.license_labels(table(spark, [])).count() == 0


def test_notices_by_exact_alignment(spark):
    """Copies of notices with one word changed, dropped or added are found; texts with half of the words aren't."""
    rng = random.Random(14)
    long = [(n.split(), label) for n, label in licenses.NOTICES.items() if len(n.split()) > 12 and "gnu" not in n]
    docs, expected = [], []
    for words_, label in long * 4:
        at = rng.randrange(1, len(words_) - 1)
        new = rng.choice([[], ["changed"], [words_[at], "added"]])
        docs += [" ".join([prose(rng, 30), *words_[:at], *new, *words_[at + 1 :], prose(rng, 30)]), " ".join([prose(rng, 9), *words_[: len(words_) // 2], prose(rng, 9)])]
        expected += [label, ""]
    rows = {r["doc_id"]: r["labels"] for r in licenses.license_labels(table(spark, docs)).collect()}
    assert [rows[k] for k in range(len(docs))] == expected


def similarity(a, b):
    shingles = lambda w: Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))
    a, b = shingles(a), shingles(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_near_duplicates(spark, texts):
    rng = random.Random(9)
    docs = list(texts)
    base = prose(rng, 150).split()
    for _ in range(30):  # near copies, some only linked through others
        base = list(base)
        base[rng.randrange(len(base))] = f"edit{rng.randrange(10**6)}"
        docs.append(" ".join(base))
    docs += [docs[0]] * 40
    links = {k: k for k in range(len(docs))}

    def root(k):
        while links[k] != k:
            k = links[k]
        return k

    split = [words(t) for t in docs]
    for i in range(len(docs)):
        for j in range(i):
            if (split[i] or split[j]) and similarity(split[i], split[j]) >= 0.8 or not split[i] and not split[j] and (docs[i] or "") == (docs[j] or ""):
                a, b = sorted((root(i), root(j)))
                links[b] = a
    expected = {k: root(k) for k in range(len(docs))}
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(table(spark, docs)).collect()}
    assert found == expected
    kept = near_duplicates.drop_near_duplicates(table(spark, docs))
    assert kept.columns == ["doc_id", "text", "word", "n"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_near_duplicates_of_odd_rows(spark):
    rows = [(1, "a b c", "", 1), (1, "a b c", "", 1), (None, "a b c", "", 1), (2, None, "", 1), (3, "", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, near_duplicates.duplicate_classes(docs).collect()), key=str)
    assert found == sorted([(1, 1), (1, 1), (None, None), (2, 2), (3, 2)], key=str)
    assert sorted((r["doc_id"] for r in near_duplicates.drop_near_duplicates(docs).collect()), key=str) == [1, 2, None]
    assert near_duplicates.duplicate_classes(table(spark, [])).count() == 0


def test_weighted_minhash_is_unbiased():
    import numpy as np

    rows = np.array([0, 0, 0, 1, 1, 1])
    shingles = np.array([1, 2, 3, 2, 3, 4], np.uint64)
    counts = np.array([3, 2, 5, 4, 1, 2])  # common: 2 + 1, all: 3 + 4 + 5 + 2
    agree = []
    for k in range(60):
        s = near_duplicates.signatures(2, rows, near_duplicates.mix(shingles + np.uint64(1000 * k)), counts)
        agree.append((s[0] == s[1]).mean())
    assert abs(np.mean(agree) - 3 / 14) < 0.02
