"""Batch jobs: ingest, consolidate, features, and all of them in one run.

Each job reads its inputs, checks every output target before the first
write, computes its tables into the shared checkpoint folder (so a bad
label, missing id or unknown source fails the job before any output is
written, and a lost executor recomputes only what it lost), then writes
Parquet.  With ``mode="overwrite"`` a rerun after a stop replaces any
partial output; otherwise an existing output fails the job up front.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.operators import compounds as CP
from assayframe.operators import consolidate as CS
from assayframe.operators import exports as EX
from assayframe.operators import features as FT
from assayframe.operators import records as R
from assayframe.operators import schemas as SC
from assayframe.sources import archives as AR
from assayframe.sources import structure_files as SF
from assayframe.sources import tables as TB

INGEST_OUTPUTS = ("compounds", "assays", "quarantine")
CONSOLIDATE_OUTPUTS = ("compound_ids", "assay_ids", "flattened")


class SourceMismatch(ValueError):
    """Delivered sources and the manifest disagree."""


def source_inventory(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per source of the records or the manifest: manifest entry, rows, valid rows."""
    counts = R.validate_records(records).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_valid")).alias("n_valid")
    )
    m = manifest.select("source", F.col("fold").cast("int").alias("fold"), "id_property", F.lit(True).alias("_in"))
    return counts.join(m, "source", "full_outer").select(
        "source",
        "fold",
        "id_property",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_valid"), F.lit(0)).cast("long").alias("n_valid"),
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_manifest"),
    )


def check_sources(records: DataFrame, manifest: DataFrame, require_all: bool = True) -> None:
    """Raise when a delivered source is not in the manifest or a manifest source has no rows.

    ``require_all=False`` allows manifest sources without records (a
    delivery of archives may hold only some of the files).  Only the
    problem sources (at most the number of distinct sources) reach the
    driver.
    """
    delivered, known = records.select("source").distinct(), manifest.select("source").distinct()
    bad = delivered.join(known, "source", "left_anti").withColumn("in_manifest", F.lit(False))
    if require_all:
        bad = bad.union(known.join(delivered, "source", "left_anti").withColumn("in_manifest", F.lit(True)))
    bad = TB.materialize(bad)
    n = bad.count()
    if n:
        named = bad.limit(100).collect()
        unknown = sorted(r["source"] for r in named if not r["in_manifest"])
        missing = sorted(r["source"] for r in named if r["in_manifest"])
        raise SourceMismatch(f"{n} sources disagree; not in manifest: {unknown}; manifest sources without records: {missing}")


def build_ingest_tables(
    records: DataFrame, label_rows: DataFrame, manifest: DataFrame, key_of: Callable[[Column], Column] | None = None
) -> dict[str, DataFrame]:
    """compounds and assays from one parse of the records, checkpointed (errors surface here)."""
    parsed = TB.materialize(CP.compound_records(records, manifest, key_of).select(*CP.COMPOUND_COLUMNS, "labels"))
    sheet = TB.materialize(CP.melt_label_sheet(label_rows))
    return {
        "compounds": parsed.select(*CP.COMPOUND_COLUMNS),
        "assays": parsed.select("mol_id", F.inline("labels")).unionByName(sheet),
    }


def ingest(
    spark: SparkSession,
    records: DataFrame,
    label_rows: DataFrame,
    manifest: DataFrame,
    output_dir: str,
    mode: str = "errorifexists",
    key_of: Callable[[Column], Column] | None = None,
    all_sources: bool = True,
) -> dict[str, str]:
    """Records and label sheet to the compounds and assays tables under ``output_dir``.

    Invalid records go to the quarantine table with their reason.  ``key_of`` makes
    the structure key from the block column in place of the built-in one; a null key
    fails the job before any write.  So does an unknown source and, if ``all_sources``,
    one without records.  Rows without a record only name their source.
    """
    TB.check_targets(spark, output_dir, INGEST_OUTPUTS, mode)
    check_sources(records, manifest, all_sources)
    records = records.where(F.col("record").isNotNull())
    tables = build_ingest_tables(records, label_rows, manifest, key_of)
    SC.check_conformance(spark, tables)
    tables["quarantine"] = R.quarantined_records(records)
    return {name: TB.write_table(df, output_dir, name, mode) for name, df in tables.items()}


def build_consolidated_tables(compounds: DataFrame, assays: DataFrame, on_conflict: str = "max") -> dict[str, DataFrame]:
    ids = TB.materialize(CS.assay_ids(assays))
    return {
        "compound_ids": CS.compound_ids(compounds),
        "assay_ids": ids,
        "flattened": TB.materialize(CS.flatten_by_structure(compounds, assays, ids, on_conflict)),
    }


def consolidate(
    spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists", on_conflict: str = "max"
) -> dict[str, str]:
    """compounds and assays under ``input_dir`` to compound_ids, assay_ids and flattened."""
    TB.check_targets(spark, output_dir, CONSOLIDATE_OUTPUTS, mode)
    compounds = TB.read_table(spark, input_dir, "compounds")
    assays = CS.stored_outcomes(TB.read_table(spark, input_dir, "assays"))
    tables = build_consolidated_tables(compounds, assays, on_conflict)
    SC.check_conformance(spark, {"assay_ids": tables["assay_ids"]})
    return {name: TB.write_table(df, output_dir, name, mode) for name, df in tables.items()}


def check_all_targets(spark: SparkSession, output_dir: str, feature_type: str, mode: str) -> None:
    """Check the feature type and the targets of ingest, consolidate and features together, before any is written."""
    FT.feature_function(feature_type)
    TB.check_targets(spark, output_dir, (*INGEST_OUTPUTS, *CONSOLIDATE_OUTPUTS, f"features_{feature_type}"), mode)


def ingest_and_consolidate(
    spark: SparkSession,
    records: DataFrame,
    label_rows: DataFrame,
    manifest: DataFrame,
    output_dir: str,
    mode: str = "errorifexists",
    key_of: Callable[[Column], Column] | None = None,
) -> dict[str, str]:
    """Both jobs into one folder; the targets of both are checked before the first write."""
    TB.check_targets(spark, output_dir, INGEST_OUTPUTS + CONSOLIDATE_OUTPUTS, mode)
    written = ingest(spark, records, label_rows, manifest, output_dir, mode, key_of)
    return written | consolidate(spark, output_dir, output_dir, mode)


def ingest_files(spark: SparkSession, folder: str, manifest: DataFrame, output_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Ingest a folder that holds one label sheet file and either zip archives or structure-data files.

    Structure-data files must be exactly those of the manifest.  Archives may hold some
    of them, any number of times, each under its name in the manifest.
    """
    TB.check_targets(spark, output_dir, INGEST_OUTPUTS, mode)
    names = SF.file_names(spark, folder)
    zipped = any(n.endswith(AR.ARCHIVE_SUFFIX) for n in names)
    if not zipped:
        sheet = SF.check_delivery(spark, folder, manifest)
        records = SF.read_structure_files(spark, f"{folder.rstrip('/')}/*{SF.STRUCTURE_SUFFIX}")
    elif any(n.endswith(SF.STRUCTURE_SUFFIX) for n in names):
        raise FileExistsError(f"{folder} holds both archives and structure-data files")
    else:
        sheet = SF.label_sheet(folder, names)
        records = AR.read_archive_files(spark, folder)
    # Checked here, records needn't be checked again for the compounds and for the quarantine.
    records = TB.dealt(records, R.checked_records)
    return ingest(spark, records, SF.read_label_lines(spark, sheet), manifest, output_dir, mode, all_sources=not zipped)


def feature_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    feature_type: str = "element",
    num_partitions: int | None = None,
    mode: str = "errorifexists",
) -> str:
    """Flattened table under ``input_dir`` to ``features_<type>`` under ``output_dir``."""
    name = f"features_{feature_type}"
    TB.check_targets(spark, output_dir, (name,), mode)
    flattened = TB.read_table(spark, input_dir, "flattened")
    return TB.write_table(FT.compute_features(flattened, feature_type, num_partitions), output_dir, name, mode)


def archives_to_features(
    spark: SparkSession,
    archives: DataFrame,
    label_rows: DataFrame,
    manifest: DataFrame,
    output_dir: str,
    feature_type: str = "element",
    mode: str = "errorifexists",
    num_partitions: int | None = None,
) -> dict[str, str]:
    """Unpack archives, ingest, consolidate and add features, in one application.

    Every target is checked before anything is written.  Records come from
    the ``.sdf`` members of the archives; a member name that is not a
    manifest source fails the job before any write.
    """
    check_all_targets(spark, output_dir, feature_type, mode)
    records = TB.materialize(AR.archive_records(archives))
    written = ingest(spark, records, label_rows, manifest, output_dir, mode, all_sources=False)
    written |= consolidate(spark, output_dir, output_dir, mode)
    return written | {f"features_{feature_type}": feature_job(spark, output_dir, output_dir, feature_type, num_partitions, mode)}


def export_fold_tables(featured: DataFrame, output_dir: str, mode: str = "errorifexists") -> str:
    """Write one row per (structure, fold) into ``fold_value=<n>`` folders.

    Fold 0 is train, 1 test and 2 score; a structure in two folds is
    written into both.
    """
    rows = featured.select(
        F.explode(F.col("fold")).alias("fold_value"), "structure_key", "mol_file", "labels", "features"
    )
    rows.write.mode("overwrite" if mode == "overwrite" else "errorifexists").partitionBy("fold_value").parquet(output_dir)
    return output_dir


MATRIX_OUTPUTS = ("matrix", "feature_columns", "label_columns")


def export_feature_matrix(
    spark: SparkSession, flattened: DataFrame, assay_ids: DataFrame, output_dir: str, feature_type: str = "tox", mode: str = "errorifexists"
) -> dict[str, str]:
    """Write one sparse matrix per fold, and the names of its feature and label columns with their positions.

    All folds share the columns.  ``matrix`` is partitioned by ``fold_value``.
    """
    TB.check_targets(spark, output_dir, MATRIX_OUTPUTS, mode)
    featured = TB.materialize(FT.compute_features(flattened, feature_type))
    written = {
        "feature_columns": TB.write_table(EX.feature_columns(featured), output_dir, "feature_columns", mode),
        "label_columns": TB.write_table(assay_ids.select("assay_id", F.col("global_id").alias("position")), output_dir, "label_columns", mode),
    }
    matrix = EX.feature_matrix(featured, TB.read_table(spark, output_dir, "feature_columns"), assay_ids)
    return written | {"matrix": TB.write_table(matrix, output_dir, "matrix", mode, "fold_value")}


def export_structure_files(records: DataFrame, output_dir: str, mode: str = "errorifexists") -> str:
    """Write each fold's structure-data files into ``fold_value=<n>``; every file holds whole records."""
    rows = records.select("fold_value", "record")
    rows.write.mode("overwrite" if mode == "overwrite" else "errorifexists").partitionBy("fold_value").text(output_dir)
    return output_dir
