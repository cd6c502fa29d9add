"""Pairs of structures with nearly the same weighted feature sets.

Similarity is weighted Jaccard over count maps: the sum of per-feature
minima over the sum of maxima.  It is never above the smaller total count
over the larger, so structures are compared only with those of about the
same total, part by part (``count_maps``).  Every pair is found, its
similarity is exact, and pairs are never shuffled: a part's structures
travel once for each part they are compared with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.functions.shipping import ship_by_value
from assayframe.operators.count_maps import PART, TILE, compared, in_parts, parts_of, two_sides
from assayframe.sources import tables as TB

ship_by_value(__name__)

THRESHOLD = 0.9


def weighted_jaccard(a: Column, b: Column) -> Column:
    """Sum of minima over sum of maxima of two ``map<string,int>`` count maps."""
    pairs = F.map_values(
        F.map_zip_with(
            a,
            b,
            lambda k, x, y: F.struct(
                F.least(F.coalesce(x, F.lit(0)), F.coalesce(y, F.lit(0))).alias("lo"),
                F.greatest(F.coalesce(x, F.lit(0)), F.coalesce(y, F.lit(0))).alias("hi"),
            ),
        )
    )
    lo = F.aggregate(pairs, F.lit(0).cast("long"), lambda acc, p: acc + p["lo"])
    hi = F.aggregate(pairs, F.lit(0).cast("long"), lambda acc, p: acc + p["hi"])
    return F.when(hi > 0, lo.cast("double") / hi.cast("double"))


def _alike(threshold: float) -> Callable:
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, tiles, right, others = two_sides(batches, TILE)
        keys, other_keys = (pa.concat_arrays(side["structure_key"].chunks) for side in (left, right))
        for i in range(len(tiles.starts)):
            for j in np.flatnonzero(others.bounds(tiles, i) >= threshold):
                if tiles is others and j < i:
                    continue
                similarity = tiles.similarities(i, others, j)
                near = similarity >= threshold
                a, b = np.nonzero(np.triu(near, 1) if tiles is others and i == j else near)
                ends = keys.take(pa.array(a + tiles.starts[i])), other_keys.take(pa.array(b + others.starts[j]))
                columns = [pc.min_element_wise(*ends), pc.max_element_wise(*ends), pa.array(similarity[a, b])]
                yield pa.RecordBatch.from_arrays(columns, ["structure_a", "structure_b", "similarity"])

    return pairs


def similar_structures(featured: DataFrame, threshold: float = THRESHOLD, split_rows: int = PART) -> DataFrame:
    """Pairs a < b of structure_key with weighted Jaccard >= ``threshold``; ``split_rows`` structures make one part."""
    features = F.map_filter("features", lambda name, n: n > 0).alias("features")
    counted = featured.select("structure_key", features).where(F.size("features") > 0)
    placed = TB.materialize(in_parts(counted, "structure_key", threshold, split_rows))
    parts = parts_of(placed)
    others = parts.withColumnsRenamed({"level": "other_level", "part": "other_part"})
    pairs = parts.join(others, F.expr("other_level = level + 1 or other_level = level and other_part >= part"))
    return compared(placed, placed, pairs, _alike(threshold), "structure_a string, structure_b string, similarity double")
