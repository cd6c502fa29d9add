"""Connected clusters of record ids and structures linked through shared ids.

Each id is linked to the smallest id of every structure that it names, so a
structure with many ids (a vehicle control) adds one link per id.  The clusters
are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.operators.components import connected_components
from assayframe.sources import tables as TB


def id_structure_clusters(compound_ids: DataFrame) -> DataFrame:
    """One row per mol_id: its cluster (smallest mol_id of the component) and sizes.

    ``compound_ids`` holds (mol_id, structure_key) pairs; repeats are removed.
    """
    pairs = TB.materialize(compound_ids.select("mol_id", "structure_key").distinct())
    structures = TB.materialize(pairs.groupBy("structure_key").agg(F.min("mol_id").alias("first_id")))
    links = pairs.join(structures, "structure_key").where("mol_id != first_id")
    components = connected_components(links, "mol_id", "first_id")
    ids = pairs.select("mol_id").distinct().join(components, F.col("mol_id") == F.col("node"), "left")
    ids = TB.materialize(ids.select("mol_id", F.coalesce("component", "mol_id").alias("cluster")))
    n_ids = ids.groupBy("cluster").agg(F.count("*").alias("n_ids"))
    placed = structures.join(ids, F.col("first_id") == F.col("mol_id"))
    n_structures = placed.groupBy("cluster").agg(F.count("*").alias("n_structures"))
    return ids.join(n_ids, "cluster").join(n_structures, "cluster").select("mol_id", "cluster", "n_ids", "n_structures")
