"""Stream jobs over made-up deliveries, stopped and started again."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from assayframe.operators import compounds as CP
from assayframe.operators import consolidate as CS
from assayframe.sources import tables as TB
from assayframe.streaming import records as S
from sdf import ETHANOL, METHYLAMINE, record


def deliver(spark, folder, name, rows):
    """One landed file of (record_key, source, day, record) rows."""
    rows = [(k, s, datetime.datetime(2025, 1, d, 23, 30), r) for k, s, d, r in rows]
    spark.createDataFrame(rows, S.RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_later_deliveries_are_never_written(spark, tmp_path):
    landing, out = f"{tmp_path}/landing", str(tmp_path / "out")

    def run():
        stream = S.read_landing(spark, f"{landing}/*", S.RECORD_SCHEMA)
        S.start_first_delivery(stream, out, f"{tmp_path}/checkpoint", available_now=True).awaitTermination()
        return sorted((r["record_key"], r["source"], r["staged_at"].day, r["record"]) for r in S.first_deliveries(spark, out).collect())

    first = [(5, "a", 3, "x\r\ny"), (4, "a", 3, "x\ny"), (3, "a", 4, "x\ny"), (4, "a", 3, "x\ny"), (6, "b", 5, "x\ny"), (7, "a", 5, "")]
    deliver(spark, landing, "1", first)
    kept = [(4, "a", 3, "x\ny"), (6, "b", 5, "x\ny"), (7, "a", 5, "")]
    assert run() == kept
    # Known texts come again after a restart, one with an earlier time and a smaller key.
    deliver(spark, landing, "2", [(1, "a", 1, "x\ny"), (8, "b", 9, "x\r\ny"), (9, "b", 9, "new")])
    assert run() == [*kept, (9, "b", 9, "new")]
    assert run() == [*kept, (9, "b", 9, "new")]


def test_structure_table_survives_a_batch_that_stopped_half_way(spark, tmp_path, monkeypatch):
    landing, out = f"{tmp_path}/landing", str(tmp_path / "out")
    manifest = spark.createDataFrame([("t.sdf", 0, "ID")], "source string, fold int, id_property string")
    sheet = spark.createDataFrame([("T2", "SR-B", 1)], "mol_id string, assay_id string, activity int")

    def run():
        stream = S.read_landing(spark, f"{landing}/*", S.RECORD_SCHEMA, 1)
        S.start_structure_upsert(stream, sheet, manifest, out, f"{tmp_path}/checkpoint", available_now=True).awaitTermination()

    one = [(1, "t.sdf", 1, record("a", *ETHANOL, [("ID", "T1"), ("NR-A", "0")])), (2, "t.sdf", 1, record("bad", *ETHANOL, end="M  EDN"))]
    two = [(3, "t.sdf", 2, record("b", *METHYLAMINE, [("ID", "T2")])), (4, "other", 2, ""), (5, "t.sdf", 2, record("c", *ETHANOL, [("ID", "T1"), ("NR-A", "1")]))]
    deliver(spark, landing, "1", one)
    run()
    deliver(spark, landing, "2", two)
    commit = S.UP.V.Change.commit
    monkeypatch.setattr(S.UP.V.Change, "commit", lambda change: 1 / 0)  # everything is written but the new listing
    try:
        run()
    except Exception as error:
        assert "ZeroDivisionError" in str(error)
    assert S.current_structures(spark, out).count() == 1
    monkeypatch.setattr(S.UP.V.Change, "commit", commit)
    run()
    records = spark.createDataFrame([(k, s, r) for k, s, _, r in (*one, *two) if s == "t.sdf"], "record_key bigint, source string, record string")
    assays = CP.extract_record_labels(records, manifest).unionByName(sheet)
    wanted = CS.flatten_by_structure(CP.extract_compounds(records, manifest), assays)
    assert sorted(map(str, S.current_structures(spark, out).collect())) == sorted(map(str, wanted.collect())) != []
    assert TB.read_table(spark, out, "quarantine").count() == 2


def test_a_batch_of_one_file_is_dealt_over_all_cores(spark, tmp_path, monkeypatch):
    manifest = spark.createDataFrame([("t.sdf", 0, "ID")], "source string, fold int, id_property string")
    sheet = spark.createDataFrame([("T2", "SR-B", 1)], "mol_id string, assay_id string, activity int")
    cores = spark.sparkContext.defaultParallelism
    text = record("a", *ETHANOL, [("ID", "T1"), ("NR-A", "0")])
    deliver(spark, f"{tmp_path}/landing", "1", [(k, "t.sdf", 1, text) for k in range(3 * cores)])
    shares, known = [], S.known_records

    def seen(records, manifest):
        shares.append([r["count"] for r in records.groupBy(F.input_file_name()).count().collect()])
        return known(records, manifest)

    monkeypatch.setattr(S, "known_records", seen)
    stream = S.read_landing(spark, f"{tmp_path}/landing/*", S.RECORD_SCHEMA)
    S.start_structure_upsert(stream, sheet, manifest, f"{tmp_path}/a", f"{tmp_path}/a-checkpoint", available_now=True).awaitTermination()
    S.start_ingest(stream, manifest, f"{tmp_path}/b", f"{tmp_path}/b-checkpoint", available_now=True).awaitTermination()
    assert shares == [[3] * cores] * 2


def test_a_batch_is_checked_once(spark, tmp_path, monkeypatch):
    manifest = spark.createDataFrame([("t.sdf", 0, "ID")], "source string, fold int, id_property string")
    good, bad = record("a", *ETHANOL, [("ID", "T1")]), record("b", *ETHANOL, end="M  EDN")
    deliver(spark, f"{tmp_path}/landing", "1", [(1, "t.sdf", 1, good), (2, "t.sdf", 1, bad), (3, "other", 1, good)])
    plans, write = {}, S.write_batch

    def written(df, output_dir, name, batch_id):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, output_dir, name, batch_id)

    monkeypatch.setattr(S, "write_batch", written)
    stream = S.read_landing(spark, f"{tmp_path}/landing/*", S.RECORD_SCHEMA)
    S.start_ingest(stream, manifest, f"{tmp_path}/out", f"{tmp_path}/checkpoint", available_now=True).awaitTermination()
    assert "V2000" not in plans["quarantine"]
    rows = S.read_log(spark, f"{tmp_path}/out", "quarantine").collect()
    assert sorted((r["record_key"], r["reason"], r["record"]) for r in rows) == [(2, "missing_end", bad), (3, "unknown_source", good)]


def test_a_batch_is_parsed_once_for_compounds_and_labels(spark):
    manifest = spark.createDataFrame([("t.sdf", 0, "ID")], "source string, fold int, id_property string")
    rows = [(1, "t.sdf", record("a", *ETHANOL, [("ID", "T1"), ("NR-A", "0")]))]
    tables = S.ingest_batch(spark.createDataFrame(rows, "record_key bigint, source string, record string"), manifest)
    assert [tuple(r) for r in tables["labels"].collect()] == [("T1", "NR-A", 0)]
    assert [(r["mol_id"], r["fold"]) for r in tables["compounds"].collect()] == [("T1", 0)]
    for name in ("compounds", "labels"):
        assert "M  END" not in tables[name]._jdf.queryExecution().optimizedPlan().toString()
