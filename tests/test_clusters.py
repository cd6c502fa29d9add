"""Connected id clusters against a union-find over the same pairs."""

from __future__ import annotations

import random

from assayframe.operators import clusters as CL


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, s in pairs:
        parent[find(("m", m))] = find(("s", s))
    groups = {}
    for m, s in pairs:
        groups.setdefault(find(("m", m)), set()).update({("m", m), ("s", s)})
    out = {}
    for members in groups.values():
        ids = sorted(x for kind, x in members if kind == "m")
        n_s = sum(1 for kind, _ in members if kind == "s")
        for m in ids:
            out[m] = (ids[0], len(ids), n_s)
    return out


def test_clusters_match_union_find(spark):
    rng = random.Random(7)
    # A long chain m0-s0-m1-s1-..., a star around one structure, repeats and random pairs.
    pairs = [(f"m{i:02d}", f"s{i}") for i in range(12)] + [(f"m{i + 1:02d}", f"s{i}") for i in range(11)]
    pairs += [(f"v{i}", "vehicle") for i in range(30)]
    pairs += [(f"r{rng.randrange(20)}", f"t{rng.randrange(15)}") for _ in range(40)]
    pairs += [(f"z{i + k:03d}", f"z{i}") for i in range(250) for k in (0, 1)]  # a chain of 251 ids
    pairs += [("alone", "single")] + pairs[:5]
    df = spark.createDataFrame(pairs, "mol_id string, structure_key string")
    got = {r["mol_id"]: (r["cluster"], r["n_ids"], r["n_structures"]) for r in CL.id_structure_clusters(df).collect()}
    assert got == union_find(pairs)
