"""Reports on made-up records and sheet lines, against values worked out by hand."""

from __future__ import annotations

import pytest

from assayframe.operators import compounds as CP
from assayframe.operators import consolidate as CS
from assayframe.operators import label_reports as LR
from assayframe.operators import molecules as MO
from assayframe.operators import quality as QA
from sdf import ACETATE_CHARGES, ETHANOL, ETHANOL_REORDERED, METHYLAMINE, SODIUM_ACETATE, record


@pytest.fixture(scope="module")
def tables(spark):
    texts = [
        ("train.sdf", record("T1", *ETHANOL, [("ID", "T1"), ("NR-AR", "1"), ("nr-gr", "1"), ("Formula", "C2H6O")])),
        ("train.sdf", record(" ", *METHYLAMINE, [("ID", "T1"), ("NR-AR", "0"), ("Formula", "CH4N")])),
        ("test.sdf", record("x", *ETHANOL_REORDERED, [("ID", "E1"), ("NR-AR", "0"), ("SR-p53", "1")])),
        ("test.sdf", record("x", *SODIUM_ACETATE, [("ID", "E2")], charges=ACETATE_CHARGES)),
        ("test.sdf", record("x", *ETHANOL, version="V3000")),
    ]
    records = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(texts)], "record_key long, source string, record string")
    manifest = spark.createDataFrame([("train.sdf", 0, "ID"), ("test.sdf", 1, "ID")], "source string, fold int, id_property string")
    compounds = CP.extract_compounds(records, manifest).cache()
    return records, manifest, compounds, CP.extract_record_labels(records, manifest).cache()


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_labels_and_ids_of_records(tables):
    records, manifest, compounds, assays = tables
    # A lower-case property name is no label.
    assert rows(assays, "mol_id", "assay_id", "activity") == [("E1", "NR-AR", 0), ("E1", "SR-p53", 1), ("T1", "NR-AR", 0), ("T1", "NR-AR", 1)]
    assert rows(CP.resolve_record_ids(records, manifest), "record_key", "mol_id", "fold") == [(0, "T1", 0), (1, "T1", 0), (2, "E1", 1), (3, "E2", 1)]
    assert CS.compound_ids(compounds).count() == 4


def test_structures_across_folds_ids_and_measurements(tables):
    _, _, compounds, assays = tables
    ethanol = compounds.where("mol_id = 'E1'").first()["structure_key"]
    assert [r["structure_key"] for r in LR.fold_overlap(compounds).collect()] == [ethanol]
    assert [r["mol_id"] for r in LR.id_collisions(compounds).collect()] == ["T1"]
    assert {r["structure_key"] for r in LR.label_conflicts(compounds, assays).collect()} == {
        r["structure_key"] for r in compounds.where("mol_id = 'T1'").collect()
    }
    assert [r["mol_id"] for r in LR.unlabelled_compounds(compounds, assays).collect()] == ["E2"]


def test_molecule_reports(tables):
    records, manifest, _, _ = tables
    assert rows(MO.formula_mismatches(records, manifest), "record_key", "declared", "computed") == [(1, "CH4N", "CH5N")]
    assert rows(MO.charge_isotope_records(records), "record_key", "net_charge", "n_charged", "n_isotopic") == [(3, 0, 2, 0)]
    assert rows(QA.title_usage(records, manifest), "source", "kind", "n_rows") == [("test.sdf", "other", 2), ("train.sdf", "blank", 1), ("train.sdf", "id", 1)]
    assert rows(QA.invalid_record_summary(records), "source", "reason") == [("test.sdf", "unsupported_version")]


def test_sheet_lines_that_repeat_the_header_are_duplicates(spark):
    lines = ["ID\tA\tB", "S1\t1\tx", "ID\tA\tB", "S2\tx\tx", "x\t1\t1", "S3\t1", "S1\t1\tx"]
    sheet = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    assert rows(QA.sheet_line_quality(sheet), "line_no", "status", "duplicate") == [
        (1, "ok", True), (2, "non_integer", True), (3, "all_null", False), (4, "null_id", False), (5, "wrong_width", False), (6, "ok", True)
    ]
