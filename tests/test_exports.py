"""Sparse matrices, structure-data files and scaffolds, on made-up structures."""

from __future__ import annotations

import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from assayframe.__main__ import main
from assayframe.functions import labels as L
from assayframe.operators import compounds as CP
from assayframe.operators import consolidate as CS
from assayframe.operators import exports as EX
from assayframe.operators import records as R
from assayframe.operators import scaffolds as SC
from assayframe.plans import jobs as J
from assayframe.sources import structure_files as SF
from sdf import ETHANOL, METHYLAMINE, record
from test_archives import SCORE, SHEET, TRAIN, delivery, tables

MANIFEST = [("a.sdf", 0, "ID"), ("b.sdf", 2, "ID")]


@pytest.fixture(scope="module")
def consolidated(spark):
    none = ([], [])
    texts = [
        ("a.sdf", record("Über  x ", *ETHANOL, [("ID", "T 2"), ("NR-B", "1"), ("SR-Ä", "0")])),
        ("a.sdf", record("Über  x ", *ETHANOL, [("ID", "T 2"), ("NR-B", "1")])),
        ("b.sdf", record("Über  y", *ETHANOL, [("ID", "S1"), ("NR-B", "0")])),
        ("b.sdf", record("d", *METHYLAMINE, [("ID", "S2"), ("NR-A", "0")])),
        ("a.sdf", record("no atoms", *none, [("ID", "T3"), ("NR-A", "1")])),
        ("a.sdf", record("unlabelled", ["Cl"], [], [("ID", "T4")])),
    ]
    records = spark.createDataFrame([(k, s, t) for k, (s, t) in enumerate(texts)], "record_key bigint, source string, record string")
    manifest = spark.createDataFrame(MANIFEST, "source string, fold int, id_property string")
    compounds = CP.extract_compounds(records, manifest)
    return J.build_consolidated_tables(compounds, CP.extract_record_labels(records, manifest))


def test_feature_matrix(spark, tmp_path, consolidated):
    J.export_feature_matrix(spark, consolidated["flattened"], consolidated["assay_ids"], str(tmp_path))
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}.parquet")
    names = [r["feature"] for r in read("feature_columns").orderBy("position").collect()]
    assert names == ["C", "C-C:1", "C-N:1", "C-O:1", "N", "O"]
    assert [tuple(r) for r in read("label_columns").orderBy("position").collect()] == [("NR-A", 0), ("NR-B", 1), ("SR-Ä", 2)]
    written = read("matrix").orderBy("fold_value").collect()
    rows = [(r["fold_value"], dict(zip((names[i] for i in r["indices"]), r["values"])), r["indices"], r["labels"]) for r in written if r["indices"]]
    ethanol, amine = {"C": 2, "O": 1, "C-C:1": 1, "C-O:1": 1}, {"C": 1, "N": 1, "C-N:1": 1}
    assert [(fold, values, labels) for fold, values, _, labels in rows if values == ethanol] == [(0, ethanol, [None, 1, 0]), (2, ethanol, [None, 1, 0])]
    assert [(fold, labels) for fold, values, _, labels in rows if values == amine] == [(2, [0, None, None])]
    assert all(indices == sorted(indices) for *_, indices, _ in rows)
    assert [tuple(r)[1:] for r in read("matrix").where("size(indices) = 0").select("structure_key", "values", "labels", "fold_value").collect()] == [([], [1, None, None], 0)]


def test_structure_files_can_be_read_again(spark, tmp_path, consolidated):
    records = EX.structure_records(consolidated["flattened"], consolidated["compound_ids"], consolidated["assay_ids"])
    J.export_structure_files(records, str(tmp_path / "out"))
    files = SF.read_structure_files(spark, f"{tmp_path}/out/*/*.txt")
    parsed = R.parse_records(files).join(CP.structure_keys(files), "record_key").collect()
    found = sorted((r["structure_key"], r["title"], sorted(r["properties"].items())) for r in parsed)
    keys = [r["structure_key"] for r in consolidated["flattened"].select("structure_key", F.explode("fold")).collect()]
    assert [k for k, *_ in found] == sorted(keys) and len(keys) == 4
    ethanol = [("NR-B", "1"), ("SR-Ä", "0"), ("mol_id", "S1")]
    assert sorted(f[1:] for f in found) == sorted([("Über  x", ethanol), ("Über  x", ethanol), ("d", [("NR-A", "0"), ("mol_id", "S2")]), ("no atoms", [("NR-A", "1"), ("mol_id", "T3")])])
    assert records.where("fold_value = 2 and record like '%NR-A%'").first()["record"].endswith("M  END\n> <mol_id>\nS2\n\n> <NR-A>\n0\n\n$$$$")


# -- scaffolds ------------------------------------------------------------------


def test_scaffold_activity(spark):
    ring = [(1, 2, 1), (2, 3, 2), (3, 1, 1)]
    blocks = {"plain": (["C"] * 3, ring), "tail": (["C", "C", "C", "O"], [*ring, (3, 4, 1)]), "hetero": (["C", "C", "N"], ring), "chain": ETHANOL, "other chain": METHYLAMINE}
    rows = [(k, [record(k, *b).split("M  END")[0] + "M  END"]) for k, b in blocks.items()]
    flattened = spark.createDataFrame(rows, "structure_key string, mol_file array<string>")
    outcomes = [("plain", "A", 1), ("tail", "A", 0), ("hetero", "A", 1), ("chain", "A", 0), ("other chain", "A", 0), ("tail", "B", 1)]
    found = SC.scaffold_activity(flattened, spark.createDataFrame(outcomes, "structure_key string, assay_id string, activity int")).collect()
    assert sorted(tuple(r)[1:] for r in found) == [("A", 0, 2, 0, 0.0, 0.4), ("A", 3, 1, 1, 1.0, 0.4), ("A", 3, 2, 1, 0.5, 0.4), ("B", 3, 1, 1, 1.0, 1.0)]


# -- structure keys, labels and the whole chain ----------------------------------------


def ring(n):
    return [(i, (i + 1) % n) for i in range(n)]


def test_repeated_outcomes_stay(spark):
    text = record("a", *ETHANOL, [("ID", "S1"), ("NR-AR", "1")])
    records = spark.createDataFrame([(1, "b.sdf", text), (2, "b.sdf", text)], "record_key bigint, source string, record string")
    sheet = spark.createDataFrame([(0, "ID\tNR-AR"), (1, "S1\t1"), (2, "S1\t1")], "line_no bigint, line string")
    manifest = spark.createDataFrame(MANIFEST, "source string, fold int, id_property string")
    assert [tuple(r) for r in CP.assembled_assays(records, sheet, manifest).collect()] == [("S1", "NR-AR", 1)] * 4


def test_conflict_policies(spark):
    pairs = "array(struct(1 as global_id, 1 as activity), struct(2 as global_id, 0 as activity), struct(1 as global_id, 0 as activity))"
    resolved = lambda rule: spark.range(1).select(L.label_map(F.expr(pairs), rule).alias("m")).first()["m"]
    assert (resolved("max"), resolved("min")) == ({1: 1, 2: 0}, {1: 0, 2: 0})
    with pytest.raises(Exception, match="conflicting labels"):
        resolved("error")
    with pytest.raises(ValueError, match="on_conflict"):
        resolved("mean")


def test_the_whole_run_equals_its_steps(spark, tmp_path):
    files = {"train.sdf": TRAIN.encode(), "score.sdf": SCORE.encode(), "labels.txt": SHEET.encode()}
    at_once, steps = delivery(tmp_path / "a", files), delivery(tmp_path / "b", files)
    main(["run", *at_once, "--type", "bond_pair"])
    main(["ingest", *steps])
    main(["consolidate", steps[1], steps[1]])
    main(["features", steps[1], steps[1], "--type", "bond_pair", "--num-partitions", "2"])
    assert tables(spark, at_once[1]) == tables(spark, steps[1])
