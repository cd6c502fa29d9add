"""Near-duplicate structure pairs against an exhaustive comparison."""

from __future__ import annotations

import itertools
import random

from assayframe.operators import similarity as SM


def exact(a: dict, b: dict) -> float:
    keys = set(a) | set(b)
    hi = sum(max(a.get(k, 0), b.get(k, 0)) for k in keys)
    return sum(min(a.get(k, 0), b.get(k, 0)) for k in keys) / hi if hi else 0.0


def test_pairs_match_exhaustive_search(spark):
    rng = random.Random(3)
    names = [f"C-{e}:{o}" for e in ("C", "N", "O", "S") for o in (1, 2)]
    maps = {}
    for i in range(60):
        base = {n: rng.randint(1, 12) for n in rng.sample(names, 4)}
        maps[f"s{i:03d}"] = base
        # A near copy differing by one count, and an exact copy now and then.
        near = dict(base)
        k = rng.choice(sorted(near))
        near[k] += 1
        maps[f"n{i:03d}"] = near
        if i % 7 == 0:
            maps[f"d{i:03d}"] = dict(base)
    maps["empty"] = {}
    df = spark.createDataFrame(list(maps.items()), "structure_key string, features map<string,int>")
    got = {(r["structure_a"], r["structure_b"]): r["similarity"] for r in SM.similar_structures(df).collect()}
    truth = {
        (a, b): exact(maps[a], maps[b])
        for a, b in itertools.combinations(sorted(maps), 2)
        if exact(maps[a], maps[b]) >= 0.9
    }
    for pair, sim in got.items():
        assert abs(sim - exact(maps[pair[0]], maps[pair[1]])) < 1e-9 and sim >= 0.9
    assert len(set(got) & set(truth)) >= 0.9 * len(truth)
    assert len(truth) > 20


def test_salted_buckets_give_the_same_pairs(spark):
    # Forty copies of one map fill one bucket per band; splitting it into parts of one or two
    # members must neither lose nor repeat a pair.
    maps = {f"c{i:02d}": {"C-C:1": 6, "C-O:2": 1} for i in range(40)}
    rng = random.Random(5)
    for i in range(30):
        maps[f"r{i:02d}"] = {f"C-{e}:1": rng.randint(1, 9) for e in rng.sample("CNOSPF", 3)}
    df = spark.createDataFrame(list(maps.items()), "structure_key string, features map<string,int>")

    def pairs(split_rows):
        rows = SM.similar_structures(df, split_rows=split_rows).collect()
        assert len(rows) == len({(r["structure_a"], r["structure_b"]) for r in rows})
        return {(r["structure_a"], r["structure_b"]): r["similarity"] for r in rows}

    whole = pairs(10_000)
    assert set(itertools.combinations(sorted(k for k in maps if k.startswith("c")), 2)) <= set(whole)
    assert pairs(1) == whole
    assert pairs(2) == whole


def test_all_pairs_are_found_across_parts_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(SM, "TILE", 7)
    rng = random.Random(9)
    maps = {f"s{i:03d}": {n: rng.randint(1, 6) for n in rng.sample(["C-C:1", "C-N:1", "C-O:2", "N-N:1"], 3)} for i in range(300)}
    df = spark.createDataFrame(list(maps.items()), "structure_key string, features map<string,int>")
    truth = {p: exact(maps[p[0]], maps[p[1]]) for p in itertools.combinations(sorted(maps), 2)}
    found = SM.similar_structures(df, split_rows=50)
    assert {(r["structure_a"], r["structure_b"]): r["similarity"] for r in found.collect()} == {p: s for p, s in truth.items() if s >= 0.9}
    # Pairs outnumber structures by far, so they must not be moved between tasks.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan[: plan.index("FlatMapGroupsInArrow")] and "Aggregate" not in plan[: plan.index("FlatMapGroupsInArrow")]
