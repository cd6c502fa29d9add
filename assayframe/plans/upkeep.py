"""A consolidated structure table that is kept up to date while deliveries come and go.

Next to the structures the distinct compounds and outcomes are kept with their
delivery day, cut into buckets by record id.  For every structure the table counts what
supports each of its blocks, folds and outcomes.  A change looks only at the ids that it
touches: it takes back what they supported before and adds what they support now.  So
adding a delivery and withdrawing one cost what the delivery holds, not what the table
holds, and both can be repeated without harm.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.functions import columns as C
from assayframe.functions import labels as L
from assayframe.operators import compounds as CP
from assayframe.operators import consolidate as CS
from assayframe.sources import tables as TB
from assayframe.sources import versions as V

OUTCOME = "struct<assay_id:string,activity:int>"
SCHEMAS = {
    "compounds": "mol_id string, structure_key string, mol_file string, fold int, day date",
    "outcomes": "mol_id string, assay_id string, activity int, day date",
    "structures": f"structure_key string, blocks map<string,bigint>, folds map<int,bigint>, outcomes map<{OUTCOME},bigint>",
    "assay_ids": "assay_id string, global_id int",
}


def maintained(spark: SparkSession, folder: str, buckets: int = V.BUCKETS) -> V.VersionedTables:
    """The maintained tables under ``folder``; there are none before the first change."""
    return V.VersionedTables(spark, folder, SCHEMAS, buckets)


def support(compounds: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each structure the labelled compounds behind each block and fold, and the ids behind each outcome.

    Rows with a ``side`` of 1 are added and those with -1 are taken back; compounds meet
    only outcomes of their own side.  Each row of the result names one block, fold or
    outcome that gains or loses support; the other two columns are null.
    """
    key = ["mol_id", "side"]
    labelled = compounds.join(outcomes.select(key).distinct(), key, "left_semi")
    sets = [["structure_key", "mol_file"], ["structure_key", "fold"]]
    shape = labelled.groupingSets(sets, "structure_key", "mol_file", "fold").agg(F.sum("side").alias("n"))
    own = compounds.select(*key, "structure_key").distinct()
    found = own.join(outcomes.select(*key, F.struct("assay_id", "activity").alias("outcome")).distinct(), key)
    behind = found.groupBy("structure_key", "outcome").agg(F.sum("side").alias("n"))
    return shape.unionByName(behind, allowMissingColumns=True).where("n != 0")


def _counts(key: str) -> Column:
    """Aggregate: the non-null values of ``key`` with their ``n``."""
    return F.map_from_entries(F.collect_list(F.when(F.col(key).isNotNull(), F.struct(key, "n")))).alias(f"more_{key}")


def _added(counts: str, more: str, kind: str) -> Column:
    """Two maps of counts added up, without what nothing supports any more."""
    empty = F.create_map().cast(f"map<{kind},bigint>")
    total = F.map_zip_with(F.coalesce(counts, empty), F.coalesce(more, empty), lambda k, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    return F.map_filter(total, lambda k, n: n > 0).alias(counts)


def _distinct_buckets(store: V.VersionedTables, keys: DataFrame, key: str) -> list[int]:
    return [r[0] for r in keys.select(store.bucket(key)).distinct().collect()]


def _replace_ids(store: V.VersionedTables, ids: DataFrame, rewritten) -> None:
    """One change: ``rewritten`` makes the new rows of compounds and outcomes from the old ones of the buckets of ``ids``."""
    ids = TB.materialize(ids.select("mol_id").distinct())
    buckets = _distinct_buckets(store, ids, "mol_id")
    if not buckets:
        return
    change = store.change()
    old = [store.read(name, buckets) for name in ("compounds", "outcomes")]
    new = [change.replace(name, rewritten(name, df), "mol_id", buckets) for name, df in zip(("compounds", "outcomes"), old)]
    both = (after.withColumn("side", F.lit(1)).union(before.withColumn("side", F.lit(-1))) for before, after in zip(old, new))
    moved = support(*(df.join(ids, "mol_id", "left_semi") for df in both))
    moved = TB.materialize(moved.groupBy("structure_key").agg(_counts("mol_file"), _counts("fold"), _counts("outcome")))
    touched = _distinct_buckets(store, moved, "structure_key")
    structures = store.read("structures", touched).join(moved, "structure_key", "full_outer").select(
        "structure_key",
        _added("blocks", "more_mol_file", "string"),
        _added("folds", "more_fold", "int"),
        _added("outcomes", "more_outcome", OUTCOME),
    )
    change.replace("structures", structures.where(F.size("blocks") > 0), "structure_key", touched)
    known = store.read("assay_ids")
    numbered = TB.materialize(extend_assay_ids(known, new[1]))
    if numbered.count() > known.count():
        change.replace("assay_ids", numbered, None, [0])
    change.commit()


def extend_assay_ids(assay_ids: DataFrame, assays: DataFrame) -> DataFrame:
    """Existing numbering kept; names not yet numbered follow the largest id in binary order."""
    new_names = CS.distinct_assays(assays).join(assay_ids, "assay_id", "left_anti")
    top = assay_ids.agg(F.max("global_id")).first()[0]
    offset = 0 if top is None else int(top) + 1
    numbered = CS.assay_ids(new_names).select("assay_id", (F.col("global_id") + F.lit(offset)).cast("int").alias("global_id"))
    return assay_ids.select("assay_id", "global_id").unionByName(numbered)


def add_rows(store: V.VersionedTables, compounds: DataFrame, outcomes: DataFrame) -> None:
    """Add compounds and outcomes with their delivery day, null for what no delivery brought.

    Rows that are there already change nothing.
    """
    more = {"compounds": compounds, "outcomes": outcomes}
    ids = compounds.select("mol_id").union(outcomes.select("mol_id"))
    _replace_ids(store, ids, lambda name, old: old.unionByName(more[name].select(old.columns)).distinct())


def add_deliveries(store: V.VersionedTables, records: DataFrame, manifest: DataFrame, sheet: DataFrame | None = None) -> None:
    """Add all valid ``records``, with their ``staged_at``, and the label sheet's outcomes if given.

    A source that isn't in the manifest, a missing id and a bad label fail the change.
    """
    parsed = CP.compound_records(records, manifest, keep=("staged_at",))
    parsed = TB.materialize(parsed.select(*CP.COMPOUND_COLUMNS, "labels", C.utc_day(F.col("staged_at")).alias("day")))
    outcomes = parsed.select("mol_id", F.inline("labels"), "day")
    if sheet is not None:
        outcomes = outcomes.unionByName(sheet.select("*", F.lit(None).cast("date").alias("day")))
    add_rows(store, parsed.drop("labels"), outcomes)


def adopt_tables(store: V.VersionedTables, input_dir: str) -> None:
    """Take over the compounds and assays that ingest wrote; they have no delivery day and can't be withdrawn."""
    undated = lambda name: TB.read_table(store.spark, input_dir, name).withColumn("day", F.lit(None).cast("date"))
    add_rows(store, undated("compounds"), undated("assays"))


def withdraw_deliveries(store: V.VersionedTables, first: datetime.date, last: datetime.date) -> None:
    """Take back all that was delivered from day ``first`` to day ``last`` (UTC, both included).

    What other deliveries or the label sheet supply too stays.  Assay numbers stay
    as they are.  Days without deliveries change nothing.
    """
    gone = F.coalesce(F.col("day").between(F.lit(first), F.lit(last)), F.lit(False))
    ids = store.read("compounds").where(gone).select("mol_id").union(store.read("outcomes").where(gone).select("mol_id"))
    _replace_ids(store, ids, lambda name, old: old.where(~gone))


def structure_table(store: V.VersionedTables, assay_ids: DataFrame | None = None, on_conflict: str = "max") -> DataFrame:
    """The current structures, in the form of ``flatten_by_structure``.

    Labels are keyed by the lasting assay numbers, or by those of ``assay_ids``.
    """
    numbers = (store.read("assay_ids") if assay_ids is None else assay_ids).collect()  # the assay vocabulary
    names = F.array(*(F.lit(r["assay_id"]) for r in numbers)).cast("array<string>")
    ids = F.map_from_arrays(names, F.array(*(F.lit(r["global_id"]) for r in numbers)).cast("array<int>"))
    pairs = F.transform(F.map_keys("outcomes"), lambda o: F.struct(ids[o["assay_id"]].alias("global_id"), o["activity"].alias("activity")))
    return store.read("structures").select(
        "structure_key",
        F.sort_array(F.map_keys("blocks")).alias("mol_file"),
        L.label_map(F.sort_array(pairs), on_conflict).alias("labels"),
        F.sort_array(F.map_keys("folds")).alias("fold"),
    )


def binary_order_ids(store: V.VersionedTables) -> DataFrame:
    """The numbering that consolidating everything anew would give."""
    return CS.assay_ids(store.read("outcomes"))
