"""Consolidation by structure checked against a brute-force Python version."""

from __future__ import annotations

from collections import Counter, defaultdict

from assayframe.operators import consolidate as CS
from assayframe.plans import jobs as J
from assayframe.sources import tables as TB

# Made-up compounds rows: repeated rows, an id naming two structures, an
# id with no labels and a structure in two folds.
COMPOUNDS = [
    ("m1", "s1", "blockA", 0),
    ("m1", "s1", "blockA", 0),
    ("m2", "s1", "blockB", 1),
    ("m3", "s2", "blockC", 0),
    ("m3", "s3", "blockD", 2),
    ("m4", "s4", "blockE", 0),
]
# Made-up assay rows: conflicting values, repeats and an orphan id.
ASSAYS = [
    ("m1", "NR-AR", 0),
    ("m1", "NR-AR", 1),
    ("m1", "SR-HSE", 0),
    ("m2", "NR-AR", 0),
    ("m2", "NR-AR", 0),
    ("m3", "NR-CAR.1", 1),
    ("m9", "NR-AR", 1),
]


def frames(spark):
    c = spark.createDataFrame(COMPOUNDS, "mol_id string, structure_key string, mol_file string, fold int")
    a = spark.createDataFrame(ASSAYS, "mol_id string, assay_id string, activity int")
    return c, a


def brute_force():
    names = sorted({a for _, a, _ in ASSAYS})
    gid = {n: i for i, n in enumerate(names)}
    labelled = {m for m, _, _ in ASSAYS}
    files, folds, labels = defaultdict(set), defaultdict(set), defaultdict(dict)
    for m, s, f, fold in COMPOUNDS:
        if m not in labelled:
            continue
        files[s].add(f)
        folds[s].add(fold)
        for m2, a, v in ASSAYS:
            if m2 == m:
                k = gid[a]
                labels[s][k] = max(v, labels[s].get(k, v))
    return gid, {s: (sorted(files[s]), labels[s], sorted(folds[s])) for s in files}


def test_assay_ids_dense_binary_order(spark):
    _, a = frames(spark)
    got = {r["assay_id"]: r["global_id"] for r in CS.assay_ids(a).collect()}
    assert got == brute_force()[0]


def test_flatten_matches_brute_force(spark):
    c, a = frames(spark)
    got = {
        r["structure_key"]: (r["mol_file"], dict(r["labels"]), r["fold"])
        for r in CS.flatten_by_structure(c, a).collect()
    }
    assert got == brute_force()[1]


def test_stored_outcomes_are_the_distinct_rows(spark):
    _, a = frames(spark)
    odd = spark.createDataFrame([(None, "SR-X", 1), ("m1", "SR-X", None), ("m1", "SR-X", None)], a.schema)
    for assays in (a.union(odd), a.limit(0)):
        stored = CS.stored_outcomes(assays)
        assert stored.columns == assays.columns
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, assays.distinct().collect()))


def test_consolidation_reads_the_assays_table_once(spark, tmp_path, monkeypatch):
    for name, df in zip(("compounds", "assays"), frames(spark)):
        TB.write_table(df, str(tmp_path), name)
    given, build = [], J.build_consolidated_tables
    monkeypatch.setattr(J, "build_consolidated_tables", lambda c, a, *more: given.append(a) or build(c, a, *more))
    J.consolidate(spark, str(tmp_path), f"{tmp_path}/out")
    # All steps work on what was kept, not on the delivered table.
    assert given[0].inputFiles() and not any("assays.parquet" in f for f in given[0].inputFiles())
    flat = spark.read.parquet(f"{tmp_path}/out/flattened.parquet").collect()
    assert {r["structure_key"]: (r["mol_file"], dict(r["labels"]), r["fold"]) for r in flat} == brute_force()[1]


def test_label_join_is_many_to_many(spark):
    c, a = frames(spark)
    expected = sum(1 for cm, *_ in COMPOUNDS for am, *_ in ASSAYS if cm == am)
    assert CS.compound_label_join(c, a).count() == expected


def test_structure_labels_keep_conflict_counts(spark):
    c, a = frames(spark)
    rows = {(r["structure_key"], r["assay_id"]): r for r in CS.structure_labels(c, a).collect()}
    s1 = rows[("s1", "NR-AR")]
    # s1 joins m1 (2 compounds rows x 2 NR-AR rows) and m2 (1 x 2).
    assert (s1["activity"], s1["n_values"], s1["n_rows"]) == (1, 2, 6)


def test_flattening_computes_unsaved_compounds_once(spark):
    c, a = frames(spark)
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    odd = spark.createDataFrame([(None, "s5", "blockF", 0), ("m2", None, "blockG", 1)], c.schema)
    flat = CS.flatten_by_structure(c.union(odd).mapInArrow(seen, c.schema), a).collect()
    assert computed.value == len(COMPOUNDS) + 2
    # A missing id has no labels, and a missing key is no structure.
    assert {r["structure_key"]: (r["mol_file"], dict(r["labels"]), r["fold"]) for r in flat} == brute_force()[1]
