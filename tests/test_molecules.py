"""Structure keys, fragments and formulas of hand-built molecules."""

from __future__ import annotations

from pyspark.sql import Row

from assayframe.operators import compounds as CP
from assayframe.operators import molecules as MO
from sdf import ACETATE_CHARGES, ACETIC_ACID, ETHANOL, ETHANOL_REORDERED, METHYLAMINE, SODIUM_ACETATE, record


def frame(spark, texts):
    rows = [Row(record_key=i, source="train.sdf", record=t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "record_key long, source string, record string")


def keys(spark, texts):
    out = CP.structure_keys(frame(spark, texts)).orderBy("record_key").collect()
    return [r["structure_key"] for r in out]


def test_key_ignores_atom_order_title_and_line_ends(spark):
    k = keys(
        spark,
        [
            record("ethanol", *ETHANOL),
            record("", *ETHANOL_REORDERED),
            record("VEHICLE CONTROL ", *ETHANOL, crlf=True),
            record("other", *METHYLAMINE),
        ],
    )
    assert k[0] == k[1] == k[2]
    assert k[3] != k[0]


def test_key_sees_charge_and_isotope(spark):
    atoms, bonds = ACETIC_ACID
    k = keys(
        spark,
        [
            record("acid", atoms, bonds),
            record("anion", atoms, bonds, charges=[(4, -1)]),
            record("labelled", atoms, bonds, isotopes=[(1, 13)]),
        ],
    )
    assert len(set(k)) == 3


def test_salt_fragments_and_parent(spark):
    salt = record("salt", *SODIUM_ACETATE, charges=ACETATE_CHARGES)
    anion = record("anion", *ACETIC_ACID, charges=[(4, -1)])
    df = frame(spark, [salt, anion])
    frags = {r["record_key"]: r for r in MO.fragment_counts(df).collect()}
    assert frags[0]["n_fragments"] == 2 and frags[0]["largest_fragment"] == 4
    assert frags[1]["n_fragments"] == 1
    parents = {r["record_key"]: r["parent_key"] for r in MO.parent_structures(df).collect()}
    assert parents[0] == parents[1] == keys(spark, [anion])[0]


def test_ring_and_formula(spark):
    ring = (["C"] * 6, [(1, 2, 2), (2, 3, 1), (3, 4, 2), (4, 5, 1), (5, 6, 2), (6, 1, 1)])
    df = frame(spark, [record("benzene", *ring)])
    facts = MO.molecule_facts(df).select("molecule.formula").first()
    assert facts["formula"] == "C6H6"
    rings = MO.ring_counts(df).first().asDict()
    assert rings["rings"] == 1 and rings["n_double"] == 3 and rings["n_single"] == 3


def test_pairs_of_one_substance(spark):
    ring = lambda first: (["C"] * 5 + ["N", "C"], [(i + 1, (i + 1) % 6 + 1, 1 + (i + first) % 2) for i in range(6)] + [(1, 7, 1)])
    ketone, enol = (["C", "C", "O"], [(1, 2, 1), (2, 3, 2)]), (["C", "C", "O"], [(1, 2, 2), (2, 3, 1)])
    pairs = [(ETHANOL, ETHANOL_REORDERED), (ring(0), ring(1)), (ketone, enol), (ETHANOL, METHYLAMINE)]
    rows = [(i, record("a", *a), record("b", *b)) for i, (a, b) in enumerate(pairs)]
    rows.append((4, record("a", *ETHANOL), record("b", *ETHANOL, end="M  EDN")))
    out = MO.compare_pairs(spark.createDataFrame(rows, "pair_key long, record_a string, record_b string")).orderBy("pair_key").collect()
    assert [(r["same_key"], r["relation"]) for r in out] == [
        (True, "same"), (True, "bond_orders"), (False, "hydrogens"), (False, "different"), (None, "invalid")
    ]
