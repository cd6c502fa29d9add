"""Melting the wide label sheet: nulls, short lines, dotted names, repeats."""

from __future__ import annotations

import pytest

from assayframe.operators import compounds as CP

# A made-up sheet; line 5 is short, line 6 repeats line 2, line 7 has id x.
LINES = [
    (10, "Sample ID\tNR-AR\tNR-CAR.1\tViability"),
    (11, "S1\t1\tx\t0"),
    (12, "S2\t\t0\t1\r"),
    (13, "S3\tx\tx\tx"),
    (14, "S4\t0"),
    (15, "S1\t1\tx\t0"),
    (16, "x\t1\t1\t1"),
]


def sheet(spark, lines=LINES):
    return spark.createDataFrame(lines, "line_no long, line string")


def test_melt(spark):
    got = sorted(tuple(r) for r in CP.melt_label_sheet(sheet(spark)).collect())
    assert got == sorted(
        [
            ("S1", "NR-AR", 1),
            ("S1", "Viability", 0),
            ("S2", "NR-CAR.1", 0),
            ("S2", "Viability", 1),
            ("S4", "NR-AR", 0),
            ("S1", "NR-AR", 1),
            ("S1", "Viability", 0),
        ]
    )


def test_wide_read_keeps_dotted_names(spark):
    df = CP.read_label_sheet(sheet(spark))
    assert df.columns == ["line_no", "Sample ID", "NR-AR", "NR-CAR.1", "Viability"]
    row = df.where("line_no = 12").first()
    assert row["NR-AR"] is None and row["NR-CAR.1"] == 0 and row["Viability"] == 1


def test_non_integer_cell_fails(spark):
    bad = LINES + [(17, "S5\t0.5\t1\t1")]
    with pytest.raises(Exception, match="not an integer"):
        CP.melt_label_sheet(sheet(spark, bad)).collect()
