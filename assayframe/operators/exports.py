"""Consolidated structures in the forms that other tools read: sparse matrices and structure-data files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayframe.operators import features as FT


def feature_columns(featured: DataFrame) -> DataFrame:
    """``feature`` and ``position``: all distinct feature names, numbered from 0 in binary order."""
    names = featured.select(F.explode(F.map_keys("features")).alias("feature")).distinct()
    return names.select("feature", (F.row_number().over(Window.orderBy("feature")) - 1).alias("position"))


def feature_matrix(featured: DataFrame, columns: DataFrame, assay_ids: DataFrame) -> DataFrame:
    """One sparse row per structure and fold: ``fold_value``, ``structure_key``, ``indices``, ``values``, ``labels``.

    ``indices`` are the ascending positions of features that aren't 0, ``values`` their counts.
    ``labels`` has an entry for every assay in the order of ``assay_ids``, null where the
    structure wasn't measured.  A structure without features has empty arrays.
    """
    counts = featured.select("structure_key", F.explode("features").alias("feature", "count")).where("count != 0")
    cells = F.array_sort(F.collect_list(F.struct("position", F.col("count").cast("double").alias("count")))).alias("cells")
    rows = counts.join(columns, "feature").groupBy("structure_key").agg(cells)
    every = F.sequence(F.lit(0), F.lit(assay_ids.count() - 1)) if not assay_ids.isEmpty() else F.array().cast("array<int>")
    return featured.join(rows, "structure_key", "left").select(
        F.explode("fold").alias("fold_value"),
        "structure_key",
        F.coalesce("cells.position", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("cells.count", F.array().cast("array<double>")).alias("values"),
        F.transform(every, lambda assay: F.col("labels")[assay]).alias("labels"),
    )


def data_property(name: Column, value: Column) -> Column:
    """The lines of one named property of a record."""
    return F.concat(F.lit("> <"), name, F.lit(">\n"), value.cast("string"), F.lit("\n"))


def structure_records(flattened: DataFrame, compound_ids: DataFrame, assay_ids: DataFrame) -> DataFrame:
    """The text of every structure for each fold: ``fold_value``, ``structure_key`` and ``record``.

    A record holds the structure's first block, its smallest id as ``mol_id`` and one
    property per measured assay, in binary order, and ends with ``$$$$``.
    """
    ids = compound_ids.groupBy("structure_key").agg(F.min("mol_id").alias("mol_id"))
    measured = flattened.select("structure_key", F.explode("labels").alias("global_id", "activity")).join(assay_ids, "global_id")
    labels = F.array_sort(F.collect_list(F.struct("assay_id", "activity"))).alias("outcomes")
    rows = flattened.drop("labels").join(ids, "structure_key").join(measured.groupBy("structure_key").agg(labels), "structure_key")
    outcomes = F.transform("outcomes", lambda o: data_property(o["assay_id"], o["activity"]))
    lines = F.concat(F.array(FT.first_block(F.col("mol_file")), data_property(F.lit("mol_id"), F.col("mol_id"))), outcomes, F.array(F.lit("$$$$")))
    return rows.select(F.explode("fold").alias("fold_value"), "structure_key", F.array_join(lines, "\n").alias("record"))
