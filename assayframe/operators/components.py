"""Connected components of a graph of any size and shape.

Nodes are drawn to the smallest node of their neighbourhood in alternating
steps: first each node's larger neighbours, then the smaller ones and the node
itself.  Both steps keep the components, and the edges end as one star around
each component's smallest node, in a number of rounds that grows with the
logarithm of the longest path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from assayframe.sources.tables import scratch_dir


def _staged(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for every node of an edge.

    Edges are undirected; repeated edges and loops do no harm, edges with a null
    end are left out.
    """
    folder = scratch_dir(edges.sparkSession, "components")
    path = lambda: f"{folder}/{uuid.uuid4().hex}"
    edges = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).dropna().distinct()
    edges, before = _staged(edges, path()), None
    while before != (now := _state(edges)):
        before = now
        # Larger neighbours of each node move to the smallest node around it.
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        least = _staged(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), path())
        edges = _staged(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), path())
        # Smaller neighbours of each node, and the node, move to the smallest of them.
        least = _staged(edges.groupBy("u").agg(F.min("v").alias("m")), path())
        moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v")
        edges = _staged(moved.union(least).distinct(), path())
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
