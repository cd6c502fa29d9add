"""The maintained structure table equals a fresh consolidation after every change. All rows are made up."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from assayframe.operators import compounds as CP
from assayframe.operators import consolidate as CS
from assayframe.plans import upkeep as UP
from assayframe.sources import versions as V
from sdf import ETHANOL, METHYLAMINE, record

COMPOUNDS, OUTCOMES = UP.SCHEMAS["compounds"], UP.SCHEMAS["outcomes"]


def rows(df):
    return sorted((r["structure_key"], tuple(r["mol_file"]), tuple(sorted(r["labels"].items())), tuple(r["fold"])) for r in df.collect())


def fresh(compounds, outcomes, ids):
    return rows(CS.flatten_by_structure(compounds.drop("day"), outcomes.drop("day"), ids))


def day(n):
    return datetime.date(2025, 1, n)


def test_additions_and_withdrawals_equal_a_fresh_consolidation(spark, tmp_path):
    rng = random.Random(2)
    # Ids are shared by structures, structures by ids, and many rows repeat on other days.
    compounds = [(f"m{rng.randrange(30)}", f"s{rng.randrange(12)}", f"b{rng.randrange(20)}", rng.randrange(3), day(rng.randrange(1, 6))) for _ in range(150)]
    outcomes = [(f"m{rng.randrange(40)}", f"NR-{rng.randrange(5)}", rng.randrange(2), rng.choice([None, day(rng.randrange(1, 6))])) for _ in range(80)]
    store = UP.maintained(spark, str(tmp_path / "kept"), buckets=4)
    added = [set(), set()]
    for days in ([None, day(1), day(2)], [day(3)], [day(3)], [day(4), day(5)]):
        new = [[r for r in table if r[-1] in days] for table in (compounds, outcomes)]
        UP.add_rows(store, spark.createDataFrame(new[0], COMPOUNDS), spark.createDataFrame(new[1], OUTCOMES))
        added = [a | set(n) for a, n in zip(added, new)]
        now = [spark.createDataFrame(list(a), s) for a, s in zip(added, (COMPOUNDS, OUTCOMES))]
        assert rows(UP.structure_table(store)) == fresh(*now, store.read("assay_ids"))
    numbers = sorted(map(tuple, store.read("assay_ids").collect()))
    left = [spark.createDataFrame([r for r in a if r[-1] not in (day(2), day(3))], s) for a, s in zip(added, (COMPOUNDS, OUTCOMES))]
    for _ in range(2):  # the second withdrawal finds nothing
        UP.withdraw_deliveries(store, day(2), day(3))
        assert rows(UP.structure_table(store)) == fresh(*left, store.read("assay_ids"))
    assert sorted(map(tuple, store.read("assay_ids").collect())) == numbers
    version = store.version
    UP.withdraw_deliveries(store, day(20), day(30))
    assert store.version == version
    # Another session that opens the folder sees the same tables.
    assert rows(UP.structure_table(UP.maintained(spark, str(tmp_path / "kept")))) == rows(UP.structure_table(store))


def test_only_changes_of_support_are_left(spark):
    old_c, old_o = [("m1", "s1", "b1", 0), ("m2", "s1", "b1", 1)], [("m1", "NR-A", 1), ("m2", "NR-A", 1)]
    # The first id comes once more, the second has no outcome any more, and a missing id never has one.
    new_c, new_o = [*old_c, old_c[0], (None, "s2", "b2", 0)], [old_o[0], old_o[0], (None, "NR-A", 1)]
    sided = lambda new, old: [(*r, side) for rows, side in ((new, 1), (old, -1)) for r in rows]
    compounds = spark.createDataFrame(sided(new_c, old_c), "mol_id string, structure_key string, mol_file string, fold int, side int")
    outcomes = spark.createDataFrame(sided(new_o, old_o), "mol_id string, assay_id string, activity int, side int")
    changes = {(r["structure_key"], r["mol_file"], r["fold"], r["outcome"], r["n"]) for r in UP.support(compounds, outcomes).collect()}
    # The block keeps two supporters, so it isn't named.
    assert changes == {("s1", None, 0, None, 1), ("s1", None, 1, None, -1), ("s1", None, None, ("NR-A", 1), -1)}


def test_merge_equals_full_consolidation(spark, tmp_path):
    schema_c = "mol_id string, structure_key string, mol_file string, fold int"
    schema_a = "mol_id string, assay_id string, activity int"
    old_c = [("m1", "s1", "b1", 0), ("m2", "s2", "b2", 0), ("m3", "s3", "b3", 1)]
    old_a = [("m1", "NR-AR", 0), ("m2", "NR-AR", 1), ("m3", "SR-HSE", 1), ("m5", "NR-AR", 1)]
    # New rows: a new record for an old id, a new structure, a label for a sheet-only id.
    new_c = [("m1", "s4", "b4", 0), ("m5", "s5", "b5", 2)]
    new_a = [("m1", "SR-HSE", 1), ("m2", "NR-ZZ", 0)]
    oc, oa = spark.createDataFrame(old_c, schema_c), spark.createDataFrame(old_a, schema_a)
    nc, na = spark.createDataFrame(new_c, schema_c), spark.createDataFrame(new_a, schema_a)
    for name, df in (("compounds", oc), ("assays", oa)):
        df.write.parquet(f"{tmp_path}/earlier/{name}.parquet")
    store = UP.maintained(spark, f"{tmp_path}/kept")
    UP.adopt_tables(store, f"{tmp_path}/earlier")
    today = F.lit(day(1)).alias("day")
    UP.add_rows(store, nc.select("*", today), na.select("*", today))
    full_ids = store.read("assay_ids")
    assert {r["assay_id"]: r["global_id"] for r in full_ids.collect()} == {"NR-AR": 0, "SR-HSE": 1, "NR-ZZ": 2}
    assert rows(UP.structure_table(store)) == rows(CS.flatten_by_structure(oc.unionByName(nc), oa.unionByName(na), full_ids))


def test_numbering_grows_at_its_end(spark, tmp_path):
    store = UP.maintained(spark, str(tmp_path))
    assays = lambda *names: spark.createDataFrame([("m1", n, 1, None) for n in names], OUTCOMES)
    compound = spark.createDataFrame([("m1", "s1", "b1", 0, None)], COMPOUNDS)
    UP.add_rows(store, compound, assays("NR-B", "SR-A"))
    UP.add_rows(store, compound, assays("NR-A", "SR-Z", "SR-A"))
    assert {r["assay_id"]: r["global_id"] for r in store.read("assay_ids").collect()} == {"NR-B": 0, "SR-A": 1, "NR-A": 2, "SR-Z": 3}
    assert [set(r["labels"]) for r in UP.structure_table(store).collect()] == [{0, 1, 2, 3}]
    assert UP.binary_order_ids(store).orderBy("global_id").first()["assay_id"] == "NR-A"


def test_deliveries_with_sheet(spark, tmp_path):
    texts = [
        (1, "train.sdf", 3, record("a", *ETHANOL, [("ID", "T1"), ("NR-AR", "1")])),
        (2, "train.sdf", 4, record("a", *ETHANOL, [("ID", "T1"), ("NR-AR", "1")])),
        (3, "score.sdf", 4, record("b", *METHYLAMINE, [("ID", "S1")])),
        (4, "score.sdf", 4, record("bad", *ETHANOL, end="M  EDN")),
    ]
    kind = "record_key bigint, source string, staged_at timestamp, record string"
    records = spark.createDataFrame([(k, s, datetime.datetime(2025, 1, d, 12), r) for k, s, d, r in texts], kind)
    manifest = spark.createDataFrame([("train.sdf", 0, "ID"), ("score.sdf", 2, "ID")], "source string, fold int, id_property string")
    sheet = CP.melt_label_sheet(spark.createDataFrame([(0, "ID\tSR-HSE"), (1, "S1\t0")], "line_no bigint, line string"))
    store = UP.maintained(spark, str(tmp_path))
    UP.add_deliveries(store, records, manifest, sheet)
    assert sorted((r["labels"], r["fold"]) for r in map(lambda r: {"labels": str(r["labels"]), "fold": r["fold"]}, UP.structure_table(store).collect())) == [("{0: 1}", [0]), ("{1: 0}", [2])]
    UP.withdraw_deliveries(store, day(4), day(4))
    assert [(r["labels"], r["fold"]) for r in UP.structure_table(store).collect()] == [({0: 1}, [0])]
    UP.withdraw_deliveries(store, day(1), day(31))
    assert UP.structure_table(store).count() == 0


# -- versioned tables --------------------------------------------------------------


def files(folder):
    return {str(p.relative_to(folder)) for p in folder.rglob("*.parquet") if p.is_file()}


def test_a_change_rewrites_only_its_buckets_and_is_seen_whole(spark, tmp_path):
    schemas = {"a": "k string, v int", "b": "k string, v int"}
    store = V.VersionedTables(spark, str(tmp_path), schemas, buckets=8)
    table = lambda n, v: spark.createDataFrame([(f"k{i}", v) for i in range(n)], schemas["a"])
    first = store.change()
    first.replace("a", table(50, 1), "k", range(8))
    first.replace("b", table(3, 1), None, [0])
    assert store.read("a").count() == 0
    first.commit()
    before = files(tmp_path / "data")
    one = table(1, 2)
    buckets = [r[0] for r in one.select(store.bucket("k")).collect()]
    stopped = store.change()
    stopped.replace("a", one, "k", buckets)  # made, but never committed
    again = V.VersionedTables(spark, str(tmp_path), schemas)
    assert (again.version, again.buckets, again.read("a").agg(F.sum("v")).first()[0]) == (1, 8, 50)
    second = again.change()
    second.replace("a", again.read("a", buckets).withColumn("v", F.lit(5)), "k", buckets)
    second.commit()
    new = files(tmp_path / "data") - before
    assert {n.split("/")[2] for n in new} == {f"bucket={buckets[0]}"} and before <= files(tmp_path / "data")
    changed = again.read("a").filter("v = 5").count()
    assert 0 < changed < 50 and again.read("a").count() == 50 and again.read("b").count() == 3


def test_replaced_contents_of_the_same_writer_are_deleted_in_time(spark, tmp_path):
    store = V.VersionedTables(spark, str(tmp_path), {"a": "k string"}, buckets=1)
    for _ in range(5):
        change = store.change()
        change.replace("a", spark.createDataFrame([("x",)], "k string"), "k", [0])
        change.commit()
    assert len(files(tmp_path / "data")) == 2 and store.read("a").count() == 1
