"""Named table builds over an input folder: each takes ``(spark, root)``.

``root`` holds the staged input tables (``sdf_records``,
``label_rows``, ``source_manifest``, ``sdf_archives``) as Parquet.  Each
function returns a DataFrame; the ones that stand for a writing job run
the job into a fresh folder under the shared checkpoint folder and
return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.operators import clusters as CL
from assayframe.operators import compounds as CP
from assayframe.operators import consolidate as CS
from assayframe.operators import exports as EX
from assayframe.operators import features as FT
from assayframe.operators import label_reports as LR
from assayframe.operators import models as ML
from assayframe.operators import molecules as MO
from assayframe.operators import nearest as NE
from assayframe.operators import quality as QA
from assayframe.operators import records as R
from assayframe.operators import scaffolds as SF
from assayframe.operators import schemas as SC
from assayframe.operators import similarity as SM
from assayframe.plans import jobs as J
from assayframe.sources import archives as AR
from assayframe.sources import tables as TB


def inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """sdf_records, label_rows and source_manifest under ``root``."""
    return (
        TB.read_raw(spark, root, "sdf_records"),
        TB.read_table(spark, root, "label_rows"),
        TB.read_table(spark, root, "source_manifest"),
    )


def staged_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Compounds rows with source and heavy-atom count, and assays rows with origin.

    Both are computed once and checkpointed, so the reports built on them
    run the structure-key UDF and the record parse a single time.
    """
    records, label_rows, manifest = inputs(spark, root)
    parsed = TB.materialize(sized_compounds(records, manifest, "labels"))
    sheet = TB.materialize(CP.melt_label_sheet(label_rows))
    carried = parsed.select("mol_id", F.inline("labels"), F.lit("record").alias("origin"))
    return parsed.drop("labels"), carried.unionByName(sheet.withColumn("origin", F.lit("sheet")))


def sized_compounds(records: DataFrame, manifest: DataFrame, *more: str) -> DataFrame:
    """Compounds rows with key, source and heavy-atom count."""
    return CP.compound_records(records, manifest).select(
        "record_key", "source", *CP.COMPOUND_COLUMNS, F.col("molecule.n_heavy").alias("n_heavy"), *more
    )


def _compounds_alone(spark: SparkSession, root: str) -> DataFrame:
    records, _, manifest = inputs(spark, root)
    return TB.materialize(sized_compounds(records, manifest))


def compounds_and_assays(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The compounds and assays tables, each computed once (checkpointed)."""
    compound_rows, assays = staged_tables(spark, root)
    return compound_rows.select(*CP.COMPOUND_COLUMNS), assays.select(*CP.ASSAY_COLUMNS)


def consolidated(spark: SparkSession, root: str) -> DataFrame:
    """One label row per structure, computed in memory (no output written)."""
    compounds, assays = compounds_and_assays(spark, root)
    return J.build_consolidated_tables(compounds, assays)["flattened"]


# -- records ---------------------------------------------------------------


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    return R.validate_records(TB.read_raw(spark, root, "sdf_records"))


def parse_records(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_records(TB.read_raw(spark, root, "sdf_records"))


def record_properties(spark: SparkSession, root: str) -> DataFrame:
    return R.record_properties(TB.read_raw(spark, root, "sdf_records"))


def mol_blocks(spark: SparkSession, root: str) -> DataFrame:
    return R.mol_blocks(TB.read_raw(spark, root, "sdf_records"))


def resolve_record_ids(spark: SparkSession, root: str) -> DataFrame:
    records, _, manifest = inputs(spark, root)
    return CP.resolve_record_ids(records, manifest)


def structure_keys(spark: SparkSession, root: str) -> DataFrame:
    return CP.structure_keys(TB.read_raw(spark, root, "sdf_records"))


def extract_compounds(spark: SparkSession, root: str) -> DataFrame:
    records, _, manifest = inputs(spark, root)
    return CP.extract_compounds(records, manifest)


def extract_record_labels(spark: SparkSession, root: str) -> DataFrame:
    records, _, manifest = inputs(spark, root)
    return CP.extract_record_labels(records, manifest)


def melt_label_sheet(spark: SparkSession, root: str) -> DataFrame:
    return CP.melt_label_sheet(TB.read_table(spark, root, "label_rows"))


def read_label_sheet(spark: SparkSession, root: str) -> DataFrame:
    return CP.read_label_sheet(TB.read_table(spark, root, "label_rows"))


def assembled_assays(spark: SparkSession, root: str) -> DataFrame:
    records, label_rows, manifest = inputs(spark, root)
    return CP.assembled_assays(records, label_rows, manifest)


# -- consolidation -----------------------------------------------------------


def compound_ids(spark: SparkSession, root: str) -> DataFrame:
    records, _, manifest = inputs(spark, root)
    return CS.compound_ids(CP.extract_compounds(records, manifest))


def assay_ids(spark: SparkSession, root: str) -> DataFrame:
    records, label_rows, manifest = inputs(spark, root)
    return CS.assay_ids(CP.assembled_assays(records, label_rows, manifest))


def compound_label_join(spark: SparkSession, root: str) -> DataFrame:
    compounds, assays = compounds_and_assays(spark, root)
    return CS.compound_label_join(compounds, assays)


def structure_label_pairs(spark: SparkSession, root: str) -> DataFrame:
    compounds, assays = compounds_and_assays(spark, root)
    return CS.structure_label_pairs(compounds, assays)


def structure_labels(spark: SparkSession, root: str) -> DataFrame:
    compounds, assays = compounds_and_assays(spark, root)
    return CS.structure_labels(compounds, assays)


def flattened_labels_long(spark: SparkSession, root: str) -> DataFrame:
    """Label maps exploded back to (structure_key, assay name, activity)."""
    compounds, assays = compounds_and_assays(spark, root)
    tables = J.build_consolidated_tables(compounds, assays)
    long = tables["flattened"].select("structure_key", F.explode("labels").alias("global_id", "activity"))
    return long.join(F.broadcast(tables["assay_ids"]), "global_id", "inner").select(
        "structure_key", "assay_id", "activity"
    )


# -- jobs --------------------------------------------------------------------


def ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest job into a fresh folder and return the compounds table."""
    records, label_rows, manifest = inputs(spark, root)
    out = TB.scratch_dir(spark, "ingest")
    J.ingest(spark, records, label_rows, manifest, out)
    return TB.read_table(spark, out, "compounds")


def consolidate(spark: SparkSession, root: str) -> DataFrame:
    """Run ingest then consolidate into fresh folders; return the flattened table."""
    records, label_rows, manifest = inputs(spark, root)
    out = TB.scratch_dir(spark, "consolidate")
    J.ingest_and_consolidate(spark, records, label_rows, manifest, out)
    return TB.read_table(spark, out, "flattened")


def consolidate_by_own_key(spark: SparkSession, root: str) -> DataFrame:
    """Consolidate with the molecular formula as identity, so isomers share one row."""
    records, label_rows, manifest = inputs(spark, root)
    out = TB.scratch_dir(spark, "by-formula")
    J.ingest_and_consolidate(spark, records, label_rows, manifest, out, key_of=lambda block: F.col("molecule.formula"))
    return TB.read_table(spark, out, "flattened")


def unpack_archives(spark: SparkSession, root: str) -> DataFrame:
    return AR.unpack_archives(TB.read_raw(spark, root, "sdf_archives")).select(
        "archive_key", "archive_name", "member", "source", "ordinal", "record"
    )


def archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    return AR.archive_inventory(TB.read_raw(spark, root, "sdf_archives"), TB.read_table(spark, root, "source_manifest"))


def archives_to_features(spark: SparkSession, root: str) -> DataFrame:
    """Archives to element-count features in one run; returns the feature table."""
    out = TB.scratch_dir(spark, "archives")
    J.archives_to_features(
        spark,
        TB.read_raw(spark, root, "sdf_archives"),
        TB.read_table(spark, root, "label_rows"),
        TB.read_table(spark, root, "source_manifest"),
        out,
        feature_type="element",
    )
    return TB.read_table(spark, out, "features_element")


def element_count_features(spark: SparkSession, root: str) -> DataFrame:
    return FT.compute_features(consolidated(spark, root), "element")


def bond_pair_features(spark: SparkSession, root: str) -> DataFrame:
    return FT.compute_features(consolidated(spark, root), "bond_pair")


def tox_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature type 'tox' (element and bond-pair counts together) over ten partitions."""
    return FT.compute_features(consolidated(spark, root), "tox", num_partitions=10)


def export_fold_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write element-feature rows partitioned by fold value; return what was written."""
    out = TB.scratch_dir(spark, "folds")
    featured = FT.compute_features(consolidated(spark, root), "element")
    J.export_fold_tables(featured, out)
    return spark.read.parquet(out).select("fold_value", "structure_key", "mol_file", "labels", "features")


def _consolidated_tables(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The compounds, and the tables that consolidate makes, computed in memory."""
    compounds, assays = compounds_and_assays(spark, root)
    return compounds, J.build_consolidated_tables(compounds, assays)


def feature_matrix_export(spark: SparkSession, root: str) -> DataFrame:
    """Write a sparse matrix of features and labels per fold; return the rows as written."""
    _, tables = _consolidated_tables(spark, root)
    out = TB.scratch_dir(spark, "matrices")
    J.export_feature_matrix(spark, tables["flattened"], tables["assay_ids"], out)
    return TB.read_table(spark, out, "matrix").select("fold_value", "structure_key", "indices", "values", "labels")


def export_structure_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the structures with their labels as structure-data files per fold; return the records."""
    _, tables = _consolidated_tables(spark, root)
    records = TB.materialize(EX.structure_records(tables["flattened"], tables["compound_ids"], tables["assay_ids"]))
    J.export_structure_files(records, TB.scratch_dir(spark, "structure-files"))
    return records


# -- reports -------------------------------------------------------------------


def _records(spark: SparkSession, root: str) -> DataFrame:
    return TB.read_raw(spark, root, "sdf_records")


def invalid_record_summary(spark: SparkSession, root: str) -> DataFrame:
    return QA.invalid_record_summary(_records(spark, root))


def daily_intake(spark: SparkSession, root: str) -> DataFrame:
    return QA.daily_intake(_records(spark, root))


def property_catalog(spark: SparkSession, root: str) -> DataFrame:
    return QA.property_catalog(_records(spark, root))


def approx_property_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return QA.approx_property_cardinality(_records(spark, root))


def redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    return QA.redelivered_records(_records(spark, root))


def repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    return QA.repeated_rows(_records(spark, root))


def title_usage(spark: SparkSession, root: str) -> DataFrame:
    records, _, manifest = inputs(spark, root)
    return QA.title_usage(records, manifest)


def repeated_ids_per_source(spark: SparkSession, root: str) -> DataFrame:
    records, _, manifest = inputs(spark, root)
    return QA.repeated_ids_per_source(records, manifest)


def sheet_line_quality(spark: SparkSession, root: str) -> DataFrame:
    return QA.sheet_line_quality(TB.read_table(spark, root, "label_rows"))


def source_inventory(spark: SparkSession, root: str) -> DataFrame:
    records, _, manifest = inputs(spark, root)
    return J.source_inventory(records, manifest)


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    compounds, assays = compounds_and_assays(spark, root)
    return LR.label_conflicts(compounds, assays)


def fold_overlap(spark: SparkSession, root: str) -> DataFrame:
    records, _, manifest = inputs(spark, root)
    return LR.fold_overlap(CP.extract_compounds(records, manifest))


def id_collisions(spark: SparkSession, root: str) -> DataFrame:
    records, _, manifest = inputs(spark, root)
    return LR.id_collisions(CP.extract_compounds(records, manifest))


def unlabelled_compounds(spark: SparkSession, root: str) -> DataFrame:
    compounds, assays = compounds_and_assays(spark, root)
    return LR.unlabelled_compounds(compounds, assays)


def orphan_labels(spark: SparkSession, root: str) -> DataFrame:
    compound_rows, assays = staged_tables(spark, root)
    return LR.orphan_labels(compound_rows, assays)


def label_value_profile(spark: SparkSession, root: str) -> DataFrame:
    records, label_rows, manifest = inputs(spark, root)
    return LR.label_value_profile(CP.assembled_assays(records, label_rows, manifest, with_origin=True))


def most_active_structures(spark: SparkSession, root: str) -> DataFrame:
    compounds, assays = compounds_and_assays(spark, root)
    return LR.most_active_structures(CS.structure_labels(compounds, assays))


def assay_summary(spark: SparkSession, root: str) -> DataFrame:
    compounds, assays = compounds_and_assays(spark, root)
    tables = J.build_consolidated_tables(compounds, assays)
    return LR.assay_summary(CS.structure_labels(compounds, assays), tables["flattened"])


def label_density(spark: SparkSession, root: str) -> DataFrame:
    compounds, assays = compounds_and_assays(spark, root)
    tables = J.build_consolidated_tables(compounds, assays)
    return LR.label_density(tables["flattened"], tables["assay_ids"])


def record_sheet_agreement(spark: SparkSession, root: str) -> DataFrame:
    compound_rows, assays = staged_tables(spark, root)
    return LR.record_sheet_agreement(compound_rows, assays)


def assay_coactivity(spark: SparkSession, root: str) -> DataFrame:
    compounds, assays = compounds_and_assays(spark, root)
    return LR.assay_coactivity(CS.structure_labels(compounds, assays))


def structure_size_profile(spark: SparkSession, root: str) -> DataFrame:
    return LR.structure_size_profile(_compounds_alone(spark, root))


def approx_distinct_structures(spark: SparkSession, root: str) -> DataFrame:
    return LR.approx_distinct_structures(_compounds_alone(spark, root))


def approx_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return LR.approx_size_quantiles(_compounds_alone(spark, root))


def feature_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    flattened = TB.materialize(consolidated(spark, root))
    return LR.feature_vocabulary(
        {name: FT.compute_features(flattened, name) for name in ("element", "bond_pair")}
    )


# -- molecules -------------------------------------------------------------------


def fragment_counts(spark: SparkSession, root: str) -> DataFrame:
    return MO.fragment_counts(_records(spark, root))


def parent_structures(spark: SparkSession, root: str) -> DataFrame:
    return MO.parent_structures(_records(spark, root))


def ring_counts(spark: SparkSession, root: str) -> DataFrame:
    return MO.ring_counts(_records(spark, root))


def structure_key_parity(spark: SparkSession, root: str) -> DataFrame:
    """Registry pairs: whether the structure key agrees that both records are one substance."""
    return MO.compare_pairs(TB.read_raw(spark, root, "registry_pairs"))


def charge_isotope_records(spark: SparkSession, root: str) -> DataFrame:
    return MO.charge_isotope_records(_records(spark, root))


def formula_mismatches(spark: SparkSession, root: str) -> DataFrame:
    records, _, manifest = inputs(spark, root)
    return MO.formula_mismatches(records, manifest)


# -- graph and schema -----------------------------------------------------------


def id_structure_clusters(spark: SparkSession, root: str) -> DataFrame:
    records, _, manifest = inputs(spark, root)
    return CL.id_structure_clusters(CS.compound_ids(CP.extract_compounds(records, manifest)))


def schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Conformance of the built compounds, assays and assay_ids tables; raises on failure."""
    records, label_rows, manifest = inputs(spark, root)
    tables = J.build_ingest_tables(records, label_rows, manifest)
    tables["assay_ids"] = CS.assay_ids(tables["assays"])
    return SC.check_conformance(spark, tables)


def similar_structures(spark: SparkSession, root: str) -> DataFrame:
    """Structure pairs with weighted Jaccard >= 0.9 over bond-pair feature counts."""
    featured = TB.materialize(FT.compute_features(consolidated(spark, root), "bond_pair"))
    return SM.similar_structures(featured)


def nearest_training_structures(spark: SparkSession, root: str) -> DataFrame:
    """The five train structures most similar to each score-fold structure, by bond-pair features."""
    featured = FT.compute_features(consolidated(spark, root), "bond_pair")
    return NE.nearest_structures(featured, F.array_contains("fold", 2), F.array_contains("fold", 0))


def scaffold_activity(spark: SparkSession, root: str) -> DataFrame:
    """Share of active structures per ring scaffold and assay."""
    compounds, assays = compounds_and_assays(spark, root)
    flattened = J.build_consolidated_tables(compounds, assays)["flattened"]
    return SF.scaffold_activity(flattened, CS.structure_labels(compounds, assays))


# -- models ---------------------------------------------------------------------


def _model_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    compounds, assays = compounds_and_assays(spark, root)
    flattened = J.build_consolidated_tables(compounds, assays)["flattened"]
    vectors = ML.structure_vectors(spark, FT.compute_features(flattened, "tox"))
    return vectors, compounds, assays


def activity_models(spark: SparkSession, root: str) -> DataFrame:
    """Per-assay logistic regression trained on fold 0, ROC AUC on fold-1-only structures."""
    return ML.activity_models(*_model_inputs(spark, root))


def score_fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Active-class probabilities of score-fold structures from fold-0 models."""
    return ML.score_fold_predictions(*_model_inputs(spark, root))


def label_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Missing structure-assay cells filled from the structure's other assay outcomes."""
    compounds, assays = compounds_and_assays(spark, root)
    return ML.impute_labels(CS.structure_labels(compounds, assays))
