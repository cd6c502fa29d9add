"""The most similar structures of one set for every structure of another, by exact search.

Similarity is the weighted Jaccard of two feature maps.  Equal maps are compared once.
Each part of the queries meets each part of the candidates in a task (``count_maps``),
which compares a few queries with the most promising candidates first and stops
when no others can be as similar as the neighbours found so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayframe.functions.shipping import ship_by_value
from assayframe.operators.count_maps import PART, compared, in_parts, parts_of, two_sides
from assayframe.sources import tables as TB

ship_by_value(__name__)

#: Maps of which one has this share of the other's total count may be in one part.
LEVEL = 0.5
#: Maps that are compared at once; the most promising ones lead, and their similarities rule out others.
LEADERS = 256


def _nearest(most: int) -> Callable:
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, tiles, candidates, others = two_sides(batches, LEADERS)
        ids, other_ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
        for i in range(len(tiles.starts)):
            own = ids[tiles.rows(i)]
            least = np.full(len(own), -1.0)
            row, other, similarity = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            bounds = others.bounds(tiles, i)
            for j in np.argsort(-bounds, kind="stable"):
                if bounds[j] < least.min():
                    break
                found = tiles.similarities(i, others, j)
                a, b = np.nonzero(found >= least[:, None])
                row, other = np.append(row, a), np.append(other, other_ids[others.rows(j)][b])
                similarity = np.append(similarity, found[a, b])
                order = np.lexsort((other, -similarity, row))
                row, other, similarity = row[order], other[order], similarity[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                last = place == most - 1
                least[row[last]] = similarity[last]
                row, other, similarity = (x[place < most] for x in (row, other, similarity))
            yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(other), pa.array(similarity)], ["id", "other", "similarity"])

    return best


def nearest_structures(featured: DataFrame, is_query: Column, is_candidate: Column, most: int = 5) -> DataFrame:
    """The ``most`` best candidates for every query: ``structure_key``, ``rank``, ``neighbour``, ``similarity``.

    ``featured`` has one row per structure_key, with ``features``.  A structure may be
    query and candidate, but is never its own neighbour.  Two empty maps are equal.
    Ranks start at 1; equal similarities rank by key.  With fewer candidates there are fewer rows.
    """
    entries = F.array_sort(F.map_entries(F.map_filter("features", lambda name, n: n > 0))).alias("entries")
    structures = TB.materialize(featured.select("structure_key", entries, is_query.alias("query"), is_candidate.alias("candidate")))
    features = F.map_from_entries("entries").alias("features")

    # Of structures with equal maps no more can be neighbours than are asked for, and the query itself.
    one_map = Window.partitionBy("entries").orderBy("structure_key")
    some = structures.where("candidate").withColumn("place", F.row_number().over(one_map)).where(F.col("place") <= most + 1)
    maps = some.groupBy("entries").agg(F.sort_array(F.collect_list("structure_key")).alias("keys"))
    # Ids follow the order of keys, so that they decide between equal similarities.
    maps = TB.materialize(maps.orderBy(F.col("keys")[0]).select(F.monotonically_increasing_id().alias("id"), "keys", features))
    queries = TB.materialize(structures.where("query").select("entries").distinct().select(F.monotonically_increasing_id().alias("id"), "entries"))

    left, right = (TB.materialize(in_parts(rows, "id", LEVEL, PART)) for rows in (queries.select("id", features), maps.select("id", "features")))
    pairs = parts_of(left).crossJoin(parts_of(right).withColumnsRenamed({"level": "other_level", "part": "other_part"}))
    near = compared(left, right, pairs, _nearest(most + 1), "id bigint, other bigint, similarity double")
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most + 1)
    near = near.join(maps.select(F.col("id").alias("other"), "keys"), "other")

    own = structures.where("query").select("structure_key", "entries").join(queries, "entries").select("structure_key", "id")
    found = own.join(near, "id").select("structure_key", "similarity", F.explode("keys").alias("neighbour")).where("neighbour != structure_key")
    ranks = Window.partitionBy("structure_key").orderBy(F.desc("similarity"), "neighbour")
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= most).select("structure_key", "rank", "neighbour", "similarity")
