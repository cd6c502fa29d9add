"""Raw structure-data files and the command line, on small made-up files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assayframe.__main__ import main
from assayframe.plans import jobs as J
from assayframe.sources import structure_files as SF
from sdf import ETHANOL, METHYLAMINE, record

# Made-up texts: blank first lines, the end mark inside and at the start of longer lines, an empty record.
RECORDS = ["one\n\nM  END\n", "\n\nblank title", "a $$$$ b\n$$$$ is not the end\n$$$$x\nM  END\n", "", "Übung\nM  END\n"] * 40


def read(spark, path) -> list[str]:
    rows = SF.read_structure_files(spark, str(path)).collect()
    assert len({r["record_key"] for r in rows}) == len(rows)
    return sorted(r["record"] for r in rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("closing", ["\n$$$$\n", "\n$$$$", "\n", "\n$$$$\n \n\n"])
@pytest.mark.parametrize("split", ["128m", "97b"])
def test_records_do_not_depend_on_splits_or_line_ends(spark, tmp_path, line_end, closing, split):
    text = "\n$$$$\n".join(RECORDS) + closing
    (tmp_path / "a b.sdf").write_bytes(text.replace("\n", line_end).encode())
    saved = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        assert read(spark, tmp_path) == sorted(RECORDS)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_the_text_of_a_file_is_never_brought_to_one_task(spark, tmp_path):
    (tmp_path / "a.sdf").write_text("\n$$$$\n".join(r for r in RECORDS if "$$$$" not in r))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files that are too large to be sent around
        plan = SF.read_structure_files(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def delivery(folder, label="1"):
    folder.mkdir()
    (folder / "train.sdf").write_text(record("a", *ETHANOL, [("ID", "T1"), ("NR-AR", label)]) + record("bad", *ETHANOL, end="M  EDN"))
    (folder / "score.sdf").write_text(record("b", *METHYLAMINE, [("ID", "S1")]))
    (folder / "sheet.txt").write_text("ID\tNR-AR\nS1\t0\n")
    (folder.parent / "manifest.csv").write_text("source,fold,id_property\ntrain.sdf,0,ID\nscore.sdf,2,ID\n")
    return str(folder), str(folder.parent / "out"), "--manifest", str(folder.parent / "manifest.csv")


def test_command_line_from_files_to_features(spark, tmp_path):
    given = delivery(tmp_path / "in")
    main(["run", *given])
    table = lambda name: spark.read.parquet(f"{given[1]}/{name}.parquet")
    assert sorted((r["labels"][0], r["fold"]) for r in table("features_element").collect()) == [(0, [2]), (1, [0])]
    assert [(r["source"], r["reason"]) for r in table("quarantine").collect()] == [("train.sdf", "missing_end")]
    with pytest.raises(FileExistsError):
        main(["run", *given])


def test_bad_label_and_stray_file_fail_before_any_write(spark, tmp_path):
    given = delivery(tmp_path / "in", label="high")
    with pytest.raises(Exception, match="not an integer"):
        main(["ingest", *given])
    (tmp_path / "in" / "stray.sdf").write_text("")
    with pytest.raises(FileNotFoundError, match="stray.sdf"):
        main(["ingest", *given])
    assert not (tmp_path / "out").exists()


def test_combined_run_checks_every_target_first(spark, tmp_path):
    given = delivery(tmp_path / "in")
    (tmp_path / "out" / "flattened.parquet").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        J.ingest_and_consolidate(spark, None, None, None, given[1])
    assert [p.name for p in (tmp_path / "out").iterdir()] == ["flattened.parquet"]


def test_records_of_one_file_are_dealt_over_all_cores(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    (tmp_path / "t.sdf").write_text(record("a", *ETHANOL, [("ID", "T1")]) * (3 * cores))
    (tmp_path / "labels.txt").write_text("id\tSR-B\nT1\t1\n")
    manifest = spark.createDataFrame([("t.sdf", 0, "ID")], "source string, fold int, id_property string")
    monkeypatch.setattr(J, "ingest", lambda spark, records, *_, **__: records)
    records = J.ingest_files(spark, str(tmp_path), manifest, f"{tmp_path}/out")
    assert [r["count"] for r in records.groupBy(F.input_file_name()).count().collect()] == [3] * cores


def test_delivered_records_are_checked_once(spark, tmp_path, monkeypatch):
    given = delivery(tmp_path / "in")
    bad = record("bad", *ETHANOL, end="M  EDN")
    with open(f"{given[0]}/score.sdf", "a") as file:
        file.write(bad + bad + "$$$$\n")  # the same invalid record twice, then an empty one
    plans, write = {}, J.TB.write_table

    def written(df, output_dir, name, *more):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(df, output_dir, name, *more)

    monkeypatch.setattr(J.TB, "write_table", written)
    main(["ingest", *given])
    assert "V2000" not in plans["quarantine"]
    rows = spark.read.parquet(f"{given[1]}/quarantine.parquet").collect()
    wanted = [("score.sdf", "missing_end")] * 2 + [("score.sdf", "unsupported_version"), ("train.sdf", "missing_end")]
    assert sorted((r["source"], r["reason"]) for r in rows) == wanted
    assert sorted(r["mol_id"] for r in spark.read.parquet(f"{given[1]}/compounds.parquet").collect()) == ["S1", "T1"]
