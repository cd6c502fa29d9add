"""Nearest structures against a comparison with all candidates. All feature maps are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from assayframe.operators import nearest
from test_similarity import exact

SCHEMA = "structure_key string, features map<string,int>, fold array<int>"


def plain(rows, most):
    for key, features, fold in rows:
        if 2 in fold:
            likeness = sorted((-(exact(features, f) if features or f else 1.0) for k, f, other in rows if k != key and 0 in other))
            yield from ((key, i + 1, -s) for i, s in enumerate(likeness[:most]))


@pytest.mark.parametrize("part", [1000, 3])
def test_neighbours_match_a_full_comparison(spark, monkeypatch, part):
    monkeypatch.setattr(nearest, "PART", part)
    monkeypatch.setattr(nearest, "LEADERS", 7)
    rng = random.Random(8)
    names = [f"C-{e}:{o}" for e in ("C", "N", "O", "S", "Cl") for o in (1, 2)]
    rows = []
    for k in range(400):
        features = {n: rng.choice([1, 1, 2, 3, 9, 30]) for n in rng.sample(names, rng.randrange(1, 6))}
        features = rows[rng.randrange(k)][1] if k and rng.random() < 0.4 else features
        rows.append((f"s{k:03}", features, rng.choice([[0], [0], [0, 2], [1], [2]])))
    rows += [("empty1", {}, [0]), ("empty2", {}, [2]), ("zero", {"C-C:1": 0}, [0, 2])]
    table = spark.createDataFrame(rows, SCHEMA)
    has = lambda n: F.array_contains("fold", n)
    found = nearest.nearest_structures(table, has(2), has(0)).collect()
    features = {k: {n: c for n, c in f.items() if c} for k, f, _ in rows}
    assert len({(r["structure_key"], r["neighbour"]) for r in found}) == len(found)
    for r in found:
        a, b = features[r["structure_key"]], features[r["neighbour"]]
        assert r["similarity"] == pytest.approx(exact(a, b) if a or b else 1.0, abs=1e-12)
    wanted = sorted(plain([(k, features[k], fold) for k, _, fold in rows], 5))
    assert [(k, n, pytest.approx(s)) for k, n, s in wanted] == sorted((r["structure_key"], r["rank"], r["similarity"]) for r in found)


def test_few_candidates(spark):
    rows = [("a", {"C-C:1": 1}, [2]), ("b", {"N-N:1": 1}, [0]), ("c", {"C-C:1": 2}, [0, 2])]
    table = spark.createDataFrame(rows, SCHEMA)
    has = lambda n: F.array_contains("fold", n)
    found = sorted(map(tuple, nearest.nearest_structures(table, has(2), has(0)).collect()))
    assert found == [("a", 1, "c", 0.5), ("a", 2, "b", 0.0), ("c", 1, "b", 0.0)]
    assert nearest.nearest_structures(table, has(2), has(7)).count() == 0
    assert nearest.nearest_structures(table, has(7), has(0)).count() == 0


def test_structures_are_not_joined_with_each_candidate(spark):
    rows = [(f"s{k:03}", {"C-C:1": k % 40 + 1, "C-O:1": k % 7 + 1}, [0, 2]) for k in range(300)]
    table = spark.createDataFrame(rows, SCHEMA)
    has = lambda n: F.array_contains("fold", n)
    plan = nearest.nearest_structures(table, has(2), has(0))._jdf.queryExecution().sparkPlan().toString()
    # One grouped comparison of whole parts, not a similarity expression for every pair of rows.
    assert "FlatMapGroupsInArrow" in plan and "map_zip_with" not in plan
