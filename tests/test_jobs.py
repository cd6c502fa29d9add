"""Jobs: targets checked before writing, overwrite reruns, schema checks, upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from assayframe.plans import jobs as J
from sdf import ETHANOL, METHYLAMINE, record

MANIFEST = [("train.sdf", 0, "DSSTox_CID"), ("test.sdf", 1, "Compound ID"), ("score.sdf", 2, "Sample ID")]


def inputs(spark):
    texts = [
        (1, "train.sdf", record("a", *ETHANOL, [("DSSTox_CID", "T1"), ("NR-AR", "1")])),
        (2, "train.sdf", record("b", *METHYLAMINE, [("DSSTox_CID", "T2"), ("NR-AR", "0")])),
        (3, "test.sdf", record("c", *ETHANOL, [("Compound ID", "C1"), ("SR-HSE", "0")])),
        (4, "score.sdf", record("d", *METHYLAMINE, [("Sample ID", "S1")])),
        (5, "score.sdf", record("bad", *ETHANOL, end="M  EDN")),
    ]
    records = spark.createDataFrame(
        [Row(record_key=k, source=s, record=t) for k, s, t in texts], "record_key long, source string, record string"
    )
    sheet = spark.createDataFrame([(0, "Sample ID\tNR-AR"), (1, "S1\t1")], "line_no long, line string")
    manifest = spark.createDataFrame(MANIFEST, "source string, fold int, id_property string")
    return records, sheet, manifest


def test_ingest_then_consolidate(spark, tmp_path):
    records, sheet, manifest = inputs(spark)
    out = str(tmp_path / "out")
    J.ingest(spark, records, sheet, manifest, out)
    J.consolidate(spark, out, out)
    flat = {r["structure_key"]: r for r in spark.read.parquet(f"{out}/flattened.parquet").collect()}
    assert len(flat) == 2
    folds = sorted(tuple(r["fold"]) for r in flat.values())
    assert folds == [(0, 1), (0, 2)]


def test_existing_target_fails_before_any_write(spark, tmp_path):
    records, sheet, manifest = inputs(spark)
    out = str(tmp_path / "out")
    J.ingest(spark, records, sheet, manifest, out)
    J.consolidate(spark, out, out)
    before = spark.read.parquet(f"{out}/flattened.parquet").count()
    with pytest.raises(FileExistsError):
        J.consolidate(spark, out, out)
    J.ingest(spark, records, sheet, manifest, out, mode="overwrite")
    J.consolidate(spark, out, out, mode="overwrite")
    assert spark.read.parquet(f"{out}/flattened.parquet").count() == before


def test_unknown_source_fails(spark, tmp_path):
    records, sheet, manifest = inputs(spark)
    stray = spark.createDataFrame(
        [Row(record_key=9, source="other.sdf", record=record("x", *ETHANOL, [("DSSTox_CID", "X")]))],
        records.schema,
    )
    with pytest.raises(J.SourceMismatch):
        J.ingest(spark, records.unionByName(stray), sheet, manifest, str(tmp_path / "out"))


def test_own_key_replaces_the_structure_key(spark, tmp_path):
    records, sheet, manifest = inputs(spark)
    J.ingest_and_consolidate(spark, records, sheet, manifest, str(tmp_path / "formula"), key_of=lambda block: F.col("molecule.formula"))
    keys = {r["structure_key"] for r in spark.read.parquet(f"{tmp_path}/formula/flattened.parquet").collect()}
    assert keys == {"C2H6O", "CH5N"}
    with pytest.raises(Exception, match="null structure key"):
        J.ingest(spark, records, sheet, manifest, str(tmp_path / "null"), key_of=lambda block: F.lit(None).cast("string"))
    assert not (tmp_path / "null").exists()
