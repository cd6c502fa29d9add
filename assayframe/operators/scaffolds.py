"""Activity of chemical series: structures that share their rings and the chains between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.functions import molgraph
from assayframe.operators import features as FT
from assayframe.operators import records as R


def structure_scaffolds(flattened: DataFrame) -> DataFrame:
    """``structure_key``, ``scaffold_key`` and ``scaffold_atoms``; structures without rings share one scaffold of no atoms."""
    blocks = flattened.select("structure_key", FT.first_block(F.col("mol_file")).alias("mol_file"))
    found = R.molecule_columns(blocks).select("structure_key", molgraph.scaffolds(*R.GRAPH_COLUMNS).alias("scaffold"))
    return found.select("structure_key", "scaffold.*")


def scaffold_activity(flattened: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per scaffold and assay the share of active structures, next to the assay's overall share.

    ``outcomes`` has one row per structure_key and assay_id with its ``activity``.
    """
    measured = outcomes.select("structure_key", "assay_id", "activity").join(structure_scaffolds(flattened), "structure_key")
    counts = measured.groupBy("scaffold_key", "assay_id").agg(
        F.first("scaffold_atoms").alias("scaffold_atoms"),
        F.count("*").alias("n_structures"),
        F.count_if(F.col("activity") == 1).alias("n_active"),
    )
    whole = counts.groupBy("assay_id").agg((F.sum("n_active") / F.sum("n_structures")).alias("assay_rate"))
    rate = (F.col("n_active") / F.col("n_structures")).alias("active_rate")
    return counts.join(whole, "assay_id").select(
        "scaffold_key", "assay_id", "scaffold_atoms", "n_structures", "n_active", rate, "assay_rate"
    )
