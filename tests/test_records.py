"""Record validation and parsing against hand-built records, odd ones included."""

from __future__ import annotations

from pyspark.sql import Row, functions as F

from assayframe.functions import ctab
from assayframe.operators import records as R
from sdf import ETHANOL, atom_line, bond_line, record


def frame(spark, texts):
    rows = [Row(record_key=i, source="train.sdf", record=t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "record_key long, source string, record string")


def reasons(spark, texts):
    out = R.validate_records(frame(spark, texts)).orderBy("record_key").collect()
    return [r["reason"] for r in out]


def test_validation_reasons(spark):
    atoms, bonds = ETHANOL
    big_atoms = ["C"] * 120
    big_bonds = [(i, i + 1, 1) for i in range(1, 120)]
    texts = [
        record("ok", atoms, bonds),
        record("v3000", atoms, bonds, version="V3000"),
        record("extra atom claimed", atoms, bonds, n_atoms=4),
        record("bad end", atoms, bonds, end="M  EDN"),
        record("out of range", atoms, [(1, 2, 1), (2, 7, 1)]),
        record("crlf", atoms, bonds, crlf=True),
        record("large", big_atoms, big_bonds),
        "\n".join(record("truncated", atoms, bonds).split("\n")[:8]),
    ]
    assert reasons(spark, texts) == [
        None,
        "unsupported_version",
        "bad_atom_line",
        "missing_end",
        "bond_out_of_range",
        None,
        None,
        "bad_bond_line",
    ]


def test_large_atom_numbers_run_together(spark):
    atoms = ["C"] * 101
    bonds = [(i, i + 1, 1) for i in range(1, 101)]
    text = record("chain", atoms, bonds)
    assert "100101  1" in text
    df = R.molecule_columns(R.valid_records(frame(spark, [text])).select("mol_file"))
    got = df.select("bonds").first()["bonds"]
    assert (got[-1]["a"], got[-1]["b"], got[-1]["order"]) == (100, 101, 1)


def test_properties_last_wins_and_odd_headers(spark):
    atoms, bonds = ETHANOL
    comment = "first line\nsecond line with $$$$ inside\n" + "y" * 5000
    props = [("DSSTox_CID", "A-1"), ("NR-GR", "0"), ("Comment", comment), ("NR-GR", "1")]
    text = record("t", atoms, bonds, props, header_suffix="  (17)")
    parsed = R.parse_records(frame(spark, [text])).first()
    assert parsed["properties"] == {"DSSTox_CID": "A-1", "NR-GR": "1", "Comment": comment}
    long = R.record_properties(frame(spark, [text])).orderBy("position").collect()
    assert [(r["position"], r["name"]) for r in long] == [
        (0, "DSSTox_CID"), (1, "NR-GR"), (2, "Comment"), (3, "NR-GR")
    ]
    assert parsed["n_atoms"] == 3 and parsed["n_bonds"] == 2 and parsed["version"] == "V2000"


def test_mol_block_ignores_line_ends_and_properties(spark):
    atoms, bonds = ETHANOL
    lf = record("t", atoms, bonds, [("Comment", "a")])
    crlf = record("t", atoms, bonds, [("Comment", "b")], crlf=True)
    blocks = [r["mol_file"] for r in R.mol_blocks(frame(spark, [lf, crlf])).orderBy("record_key").collect()]
    assert blocks[0] == blocks[1]
    assert blocks[0].endswith("M  END") and "Comment" not in blocks[0]
    assert blocks[0].split("\n")[4] == atom_line("C").rstrip()
    assert blocks[0].split("\n")[7] == bond_line(1, 2, 1).rstrip()


def test_record_without_end_has_no_properties(spark):
    atoms, bonds = ETHANOL
    text = record("t", atoms, bonds, [("NR-GR", "1")], end="M  EDN")
    assert R.parse_records(frame(spark, [text])).first()["properties"] == {}


def test_coordinates_have_to_be_numbers(spark):
    atoms, bonds = ETHANOL
    good = record("odd", atoms, bonds)
    line = good.split("\n")[4]
    texts = [good.replace(line, f"{value:>10}" + line[10:], 1) for value in ("NaN", "Infinity", "1.5e", "-.5")]
    assert reasons(spark, texts) == ["bad_atom_line"] * 3 + [None]


def test_a_value_of_many_lines(spark):
    text = "M  END\n> <Comment>\n" + "x\n" * 100_000 + "\n> <Last>\n1\n\n$$$$"
    entries = spark.createDataFrame([(text,)], "t string").select(ctab.property_entries(F.split("t", "\n"))).first()[0]
    assert [(e["name"], len(e["value"])) for e in entries] == [("Comment", 199_999), ("Last", 1)]
