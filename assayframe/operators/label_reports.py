"""Analyses of compounds, assay outcomes and consolidated structures.

Inputs are the ``compounds`` (mol_id, structure_key, mol_file, fold) and
``assays`` (mol_id, assay_id, activity[, origin]) tables.  The merge of
the two on ``mol_id`` is many-to-many, so reports never materialise it:
both sides are first collapsed to distinct keys with row counts (a
map-side partial aggregate), and merged-row counts are products of
those counts.  A structure or id holding a large share of all rows then
costs one pre-aggregated row per distinct value, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayframe.functions import columns as C
from assayframe.operators import consolidate as CS


def label_conflicts(compounds: DataFrame, assays: DataFrame) -> DataFrame:
    """(structure, assay, activity) rows of structure-assay pairs with two or more values."""
    counts = CS.merged_label_counts(compounds, assays)
    spans = counts.groupBy("structure_key", "assay_id").agg(F.min("activity").alias("least"), F.max("activity").alias("most"))
    disputed = counts.join(spans.where("least != most"), ["structure_key", "assay_id"], "left_semi")
    return disputed.groupBy("structure_key", "assay_id", "activity").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), C.sorted_distinct("mol_id").alias("mol_ids")
    )


def fold_overlap(compounds: DataFrame) -> DataFrame:
    """Structures whose compounds rows fall in two or more folds."""
    spans = compounds.groupBy("structure_key").agg(F.min("fold").alias("least"), F.max("fold").alias("most"))
    shared = compounds.join(spans.where("least != most"), "structure_key", "left_semi")
    per_id = shared.groupBy("structure_key", "mol_id", "fold").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("structure_key").agg(
        C.sorted_distinct("fold").alias("folds"),
        F.sum("n").cast("long").alias("n_records"),
        C.sorted_distinct("mol_id").alias("mol_ids"),
    )


def id_collisions(compounds: DataFrame) -> DataFrame:
    """Record ids naming two or more distinct structures."""
    per_pair = compounds.groupBy("mol_id", "structure_key", "fold").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("mol_id")
        .agg(
            F.count_distinct("structure_key").cast("int").alias("n_structures"),
            F.sum("n").cast("long").alias("n_records"),
            C.sorted_distinct("fold").alias("folds"),
        )
        .where(F.col("n_structures") >= 2)
    )


def unlabelled_compounds(compounds: DataFrame, assays: DataFrame) -> DataFrame:
    """Distinct compounds whose mol_id has no assay row."""
    return (
        compounds.select("mol_id", "structure_key", "fold")
        .distinct()
        .join(assays.select("mol_id").distinct(), "mol_id", "left_anti")
    )


def orphan_labels(compounds: DataFrame, assays: DataFrame) -> DataFrame:
    """Assay rows per (mol_id, origin) whose id matches no compound."""
    per_id = assays.groupBy("mol_id", "origin").agg(F.count(F.lit(1)).alias("n_labels"))
    return per_id.join(compounds.select("mol_id").distinct(), "mol_id", "left_anti")


def label_value_profile(assays: DataFrame) -> DataFrame:
    """Assay rows per (assay, origin, activity)."""
    return assays.groupBy("assay_id", "origin", "activity").agg(F.count(F.lit(1)).alias("n_rows"))


def most_active_structures(structure_labels: DataFrame, top: int = 100) -> DataFrame:
    """Structures ranked densely by active assays, then measured assays; ranks up to ``top``.

    The ranking runs over one row per distinct (n_active, n_measured)
    pair, at most (assays + 1)^2 rows, so the single ordering task sees a
    bounded input however many structures there are.
    """
    per_structure = structure_labels.groupBy("structure_key").agg(
        F.count_if(F.col("activity") == 1).cast("int").alias("n_active"),
        F.count(F.lit(1)).cast("int").alias("n_measured"),
    )
    levels = per_structure.select("n_active", "n_measured").distinct()
    ranked = levels.select(
        "n_active",
        "n_measured",
        F.dense_rank().over(Window.orderBy(F.desc("n_active"), F.desc("n_measured"))).cast("int").alias("rank"),
    ).where(F.col("rank") <= top)
    return per_structure.join(F.broadcast(ranked), ["n_active", "n_measured"], "inner").select(
        "structure_key", "n_active", "n_measured", "rank"
    )


def structure_folds(flattened: DataFrame) -> DataFrame:
    """(structure_key, fold) for every fold of each consolidated structure."""
    return flattened.select("structure_key", F.explode("fold").alias("fold"))


def assay_summary(structure_labels: DataFrame, flattened: DataFrame) -> DataFrame:
    """Per (assay, fold): structures measured, actives and active share."""
    joined = structure_labels.join(structure_folds(flattened), "structure_key", "inner")
    return (
        joined.groupBy("assay_id", "fold")
        .agg(
            F.count(F.lit(1)).alias("n_structures"),
            F.count_if(F.col("activity") == 1).alias("n_active"),
        )
        .withColumn("active_rate", (F.col("n_active") / F.col("n_structures")).cast("double"))
    )


def label_density(flattened: DataFrame, assay_ids: DataFrame) -> DataFrame:
    """Per fold: structures, assays, label cells and their share of the full matrix."""
    n_assays = assay_ids.count()
    per_fold = (
        flattened.select(F.explode("fold").alias("fold"), F.size("labels").alias("cells"))
        .groupBy("fold")
        .agg(F.count(F.lit(1)).alias("n_structures"), F.sum("cells").cast("long").alias("n_cells"))
    )
    return per_fold.select(
        "fold",
        "n_structures",
        F.lit(n_assays).cast("long").alias("n_assays"),
        "n_cells",
        (F.col("n_cells") / (F.col("n_structures") * F.lit(n_assays))).cast("double").alias("density"),
    )


def record_sheet_agreement(compounds: DataFrame, assays: DataFrame) -> DataFrame:
    """Structure-assay pairs measured by both origins, with each origin's distinct values."""
    counts = CS.merged_label_counts(compounds, assays, extra=("origin",))
    values = counts.groupBy("structure_key", "assay_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("origin") == "record", F.col("activity")))).alias("record_values"),
        F.sort_array(F.collect_set(F.when(F.col("origin") == "sheet", F.col("activity")))).alias("sheet_values"),
    )
    return values.where((F.size("record_values") > 0) & (F.size("sheet_values") > 0)).withColumn(
        "agree", F.col("record_values") == F.col("sheet_values")
    )


def assay_coactivity(structure_labels: DataFrame) -> DataFrame:
    """Per assay pair a < b: structures measured in both, active in both, and Jaccard of actives.

    Structures are first grouped by their whole label pattern (the sorted
    (assay, active) list); pairs are expanded once per distinct pattern
    and weighted by its structure count, so no structure's pairs are
    materialised and a pattern shared by many structures costs one row.
    """
    patterns = (
        structure_labels.groupBy("structure_key")
        .agg(F.sort_array(F.collect_list(F.struct("assay_id", (F.col("activity") == 1).alias("active")))).alias("p"))
        .groupBy("p")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    a = patterns.select("p", "w", F.posexplode("p").alias("i", "a"))
    pairs = a.select(
        "w", "a", F.explode(F.slice(F.col("p"), F.col("i") + 2, F.greatest(F.size("p") - F.col("i") - 1, F.lit(0)))).alias("b")
    )
    agg = pairs.groupBy(F.col("a.assay_id").alias("assay_a"), F.col("b.assay_id").alias("assay_b")).agg(
        F.sum("w").cast("long").alias("n_both"),
        F.sum(F.when(F.col("a.active") & F.col("b.active"), F.col("w")).otherwise(0)).cast("long").alias("n_both_active"),
        F.sum(F.when(F.col("a.active") | F.col("b.active"), F.col("w")).otherwise(0)).cast("long").alias("_either"),
    )
    return agg.select(
        "assay_a",
        "assay_b",
        "n_both",
        "n_both_active",
        F.when(F.col("_either") > 0, F.col("n_both_active") / F.col("_either")).cast("double").alias("jaccard"),
    )


def structure_size_profile(compounds_with_size: DataFrame) -> DataFrame:
    """Per fold, over distinct (structure, fold): count, min, max and mean heavy atoms, and how many exceed 99."""
    distinct = compounds_with_size.select("structure_key", "fold", "n_heavy").dropDuplicates(["structure_key", "fold"])
    return distinct.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_structures"),
        F.min("n_heavy").cast("int").alias("min_heavy"),
        F.max("n_heavy").cast("int").alias("max_heavy"),
        F.avg("n_heavy").cast("double").alias("mean_heavy"),
        F.count_if(F.col("n_heavy") > 99).alias("n_over_99"),
    )


def approx_distinct_structures(compounds: DataFrame, exact_below: int = 100, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct structures per (source, fold), HyperLogLog++ with relative error ``rsd``.

    Estimates under ``exact_below`` are replaced by an exact count: HLL++
    is already exact there in practice (sparse mode), and the exact count
    over a group that small is cheap.
    """
    est = compounds.groupBy("source", "fold").agg(F.approx_count_distinct("structure_key", rsd).alias("est_structures"))
    small = est.where(F.col("est_structures") < exact_below * 2).select("source", "fold")
    exact = (
        compounds.join(F.broadcast(small), ["source", "fold"], "left_semi")
        .groupBy("source", "fold")
        .agg(F.count_distinct("structure_key").alias("exact"))
    )
    return est.join(exact, ["source", "fold"], "left").select(
        "source",
        "fold",
        F.when(F.col("exact") < exact_below, F.col("exact")).otherwise(F.col("est_structures")).cast("long").alias("est_structures"),
    )


def approx_size_quantiles(compounds_with_size: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 99th percentile of heavy-atom counts per fold (Greenwald-Khanna sketch)."""
    q = F.percentile_approx("n_heavy", [0.25, 0.5, 0.75, 0.99], accuracy)
    return compounds_with_size.groupBy("fold").agg(q.alias("q")).select(
        "fold",
        F.col("q")[0].cast("int").alias("q25"),
        F.col("q")[1].cast("int").alias("q50"),
        F.col("q")[2].cast("int").alias("q75"),
        F.col("q")[3].cast("int").alias("q99"),
    )


def feature_vocabulary(featured: dict[str, DataFrame]) -> DataFrame:
    """Per (feature type, feature): structures with a nonzero value and the summed value."""
    parts = []
    for feature_type, df in featured.items():
        long = df.select(F.explode("features").alias("feature", "value")).where(F.col("value") != 0)
        parts.append(
            long.groupBy("feature")
            .agg(F.count(F.lit(1)).alias("n_structures"), F.sum("value").cast("long").alias("total"))
            .select(F.lit(feature_type).alias("feature_type"), "feature", "n_structures", "total")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
