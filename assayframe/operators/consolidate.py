"""From compounds and assays to one label row per distinct structure.

The merge pairs every compounds row with every assays row of the same
``mol_id`` (inner, many-to-many).  Materialising that fan-out is needed
only by ``compound_label_join``; every aggregate over it is computed
from pre-aggregated sides instead:

* compounds collapse to (mol_id, structure_key, mol_file, fold) with a
  row count, assays to (mol_id, assay_id, activity) with a row count;
* the two are joined and merged-row counts become products of counts.

This keeps repeated rows and repeated ids from multiplying shuffle
volume, and every ``groupBy`` gets a map-side partial aggregate, so a
structure holding a large share of all rows does not overload one task
beyond its (inherently large) result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayframe.functions import columns as C
from assayframe.functions import labels as L
from assayframe.sources import tables as TB


def compound_ids(compounds: DataFrame) -> DataFrame:
    """Distinct (mol_id, structure_key) pairs, labelled or not."""
    return compounds.select("mol_id", "structure_key").distinct()


def stored_outcomes(assays: DataFrame) -> DataFrame:
    """The distinct rows of ``assays``, which is read once and kept with one row per record id.

    Consolidation looks at the outcomes for their names, their ids and their values.  Each
    of these steps then reads a row per id and not a row per outcome and delivery.
    """
    by_id = assays.groupBy("mol_id").agg(F.collect_set(F.struct("assay_id", "activity")).alias("outcomes"))
    return TB.materialize(by_id).select("mol_id", F.inline("outcomes"))


def distinct_assays(assays: DataFrame) -> DataFrame:
    return assays.select("assay_id").distinct()


def assay_ids(assays: DataFrame) -> DataFrame:
    """Dense 0-based numbering of distinct assay names in binary order.

    Only the distinct names reach the single ordering task; their number
    is the assay vocabulary, not the data size.  Binary order makes the
    numbering independent of partitioning.
    """
    names = distinct_assays(assays)
    w = Window.orderBy("assay_id")
    return names.select("assay_id", (F.row_number().over(w) - 1).cast("int").alias("global_id"))


def encode_assays(assays: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``global_id`` to assay rows (inner, many-to-one)."""
    return C.join_small(assays, ids, "assay_id", "inner")


def compound_label_join(compounds: DataFrame, assays: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every compounds row paired with every encoded assays row of its mol_id."""
    ids = assay_ids(assays) if ids is None else ids
    encoded = encode_assays(assays, ids)
    return compounds.join(encoded, "mol_id", "inner").select(
        "mol_id", "structure_key", "mol_file", "fold", "assay_id", "global_id", "activity"
    )


def _compound_counts(compounds: DataFrame) -> DataFrame:
    return compounds.groupBy("mol_id", "structure_key", "mol_file", "fold").agg(
        F.count(F.lit(1)).alias("n_compound_rows")
    )


def _assay_counts(assays: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return assays.groupBy("mol_id", "assay_id", "activity", *extra).agg(F.count(F.lit(1)).alias("n_assay_rows"))


def merged_label_counts(compounds: DataFrame, assays: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(structure_key, mol_id, assay_id, activity, ...) with ``n_rows`` merged rows behind it."""
    pairs = compounds.groupBy("mol_id", "structure_key").agg(F.count(F.lit(1)).alias("n_compound_rows"))
    joined = pairs.join(_assay_counts(assays, extra), "mol_id", "inner")
    return joined.groupBy("structure_key", "mol_id", "assay_id", "activity", *extra).agg(
        F.sum(F.col("n_compound_rows") * F.col("n_assay_rows")).alias("n_rows")
    )


def structure_assay_values(compounds: DataFrame, assays: DataFrame) -> DataFrame:
    """Distinct (structure_key, assay_id, activity) among merged rows."""
    pairs = compound_ids(compounds)
    values = assays.select("mol_id", "assay_id", "activity").distinct()
    return pairs.join(values, "mol_id", "inner").select("structure_key", "assay_id", "activity").distinct()


def structure_labels(compounds: DataFrame, assays: DataFrame) -> DataFrame:
    """Per (structure, assay): largest activity, distinct values and merged rows."""
    counts = merged_label_counts(compounds, assays)
    return counts.groupBy("structure_key", "assay_id").agg(
        F.max("activity").alias("activity"),
        F.count_distinct("activity").cast("int").alias("n_values"),
        F.sum("n_rows").cast("long").alias("n_rows"),
    )


def structure_label_pairs(compounds: DataFrame, assays: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Sorted distinct (global_id, activity) pairs per labelled structure."""
    ids = assay_ids(assays) if ids is None else ids
    values = encode_assays(structure_assay_values(compounds, assays), ids)
    return values.groupBy("structure_key").agg(
        F.sort_array(F.collect_list(F.struct(F.col("global_id"), F.col("activity")))).alias("pairs")
    )


def flatten_by_structure(
    compounds: DataFrame, assays: DataFrame, ids: DataFrame | None = None, on_conflict: str = "max"
) -> DataFrame:
    """One row per labelled structure: blocks, label map and folds.

    ``mol_file`` and ``fold`` come from compounds rows whose mol_id has at
    least one assay row (a semi join on distinct ids); ``labels`` maps
    each global_id to one activity, resolved by ``on_conflict``.

    Only digests of the blocks take part in that join.  The texts themselves
    move once, to their structure, where the labelled ones are picked out.

    Several steps read each side.  Without ``ids`` both sides may still have to be
    parsed from records, so each is computed once and kept.
    """
    if ids is None:
        compounds = TB.materialize(compounds.select("mol_id", "structure_key", "mol_file", "fold"))
        assays = stored_outcomes(assays)
        ids = TB.materialize(assay_ids(assays))
    digests = compounds.select("mol_id", "structure_key", F.md5("mol_file").alias("digest"), "fold")
    shape = (
        digests.join(assays.select("mol_id").distinct(), "mol_id", "left_semi")
        .groupBy("structure_key")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("digest", F.lit(True).alias("labelled")))).alias("labelled"),
            F.sort_array(F.collect_set("fold")).alias("fold"),
        )
    )
    blocks = compounds.groupBy("structure_key").agg(
        F.map_from_entries(F.collect_set(F.struct(F.md5("mol_file").alias("digest"), "mol_file"))).alias("blocks")
    )
    pairs = structure_label_pairs(compounds, assays, ids)
    labels = pairs.select("structure_key", L.label_map(F.col("pairs"), on_conflict).alias("labels"))
    wanted = F.map_values(F.map_zip_with("blocks", "labelled", lambda digest, block, labelled: F.when(labelled, block)))
    return shape.join(labels, "structure_key").join(blocks, "structure_key").select(
        "structure_key", F.sort_array(F.array_compact(wanted)).alias("mol_file"), "labels", "fold"
    )
