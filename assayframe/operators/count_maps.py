"""Weighted Jaccard similarity of very many pairs of feature maps.

Maps fall into levels by their total count, and a level into parts of bounded size.
A task compares one part with another.  It sorts both, so that maps next to each other
are alike, and cuts them into tiles; the smallest and largest counts of two tiles bound
the similarity of all their pairs, and most tiles are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Maps of one part, and of one tile.
PART, TILE = 20_000, 256
#: Features by which maps are sorted.
LEADING = 8


def total_count(features: Column) -> Column:
    return F.aggregate(F.map_values(features), F.lit(0).cast("bigint"), lambda total, n: total + n)


def in_parts(maps: DataFrame, key: str, likeness: float, size: int = PART) -> DataFrame:
    """``maps`` with ``level`` and ``part``; maps at least this much alike are at most one level apart."""
    width = max(-math.log(max(likeness, 1e-300)), 1e-9) * (1 + 1e-6)
    level = F.floor(F.log(F.greatest(total_count(F.col("features")), F.lit(1)).cast("double")) / width)
    levels = maps.select(level.alias("level")).groupBy("level").agg(F.ceil(F.count("*") / size).alias("parts"))
    part = F.pmod(F.xxhash64(key), F.col("parts")).alias("part")
    return maps.withColumn("level", level).join(F.broadcast(levels), "level").select(*maps.columns, "level", part)


def compared(left: DataFrame, right: DataFrame, pairs: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """What ``compare`` makes of each of the ``pairs`` of parts (``level``, ``part``, ``other_level``, ``other_part``).

    It gets the rows of both parts, ``left`` marking those of the first; a part paired with itself comes once.
    Both tables have the same columns, and ``right`` may be the same table as ``left``.
    """
    columns = ["level", "part", "other_level", "other_part"]
    others = pairs if right is not left else pairs.where("level != other_level or part != other_part")
    sides = [
        left.join(F.broadcast(pairs), ["level", "part"]).withColumn("left", F.lit(True)),
        right.withColumnsRenamed({"level": "other_level", "part": "other_part"}).join(F.broadcast(others), ["other_level", "other_part"]).withColumn("left", F.lit(False)),
    ]
    return sides[0].unionByName(sides[1]).groupBy(*columns).applyInArrow(compare, schema)


def parts_of(maps: DataFrame) -> DataFrame:
    return maps.select("level", "part").distinct()


class Tiles:
    """Feature maps in tiles; ``order`` says which row each sorted map was."""

    def __init__(self, features: pa.MapArray, names: pa.Array, size: int) -> None:
        self.size = size
        row, code, count = self._entries(features, names)
        leading = np.zeros((LEADING, len(features)), np.int64)
        first = code < LEADING
        leading[code[first], row[first]] = count[first]
        self.order = np.lexsort(leading[::-1])
        row, self.code, self.count = self._entries(features.take(pa.array(self.order)), names)
        self.total = np.bincount(row, self.count, len(features)).astype(np.int64)
        self.starts = np.arange(0, len(features), size)
        self.row, self.edges = row, np.searchsorted(row, np.append(self.starts, len(features)))
        self.high = np.zeros((len(self.starts), len(names)), np.int64)
        self.low = np.zeros_like(self.high)
        for i in range(len(self.starts)):
            codes, counts = self.tile(i)
            self.high[i, codes], self.low[i, codes] = counts.max(axis=1, initial=0), counts.min(axis=1)

    @staticmethod
    def _entries(features: pa.MapArray, names: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = features.offsets.to_numpy()
        inside = slice(offsets[0], offsets[-1])
        code = pc.index_in(features.keys[inside], names).to_numpy(zero_copy_only=False)
        return np.repeat(np.arange(len(features)), np.diff(offsets)), code, features.items[inside].to_numpy(zero_copy_only=False)

    def rows(self, i: int) -> slice:
        return slice(self.starts[i], min(self.starts[i] + self.size, len(self.order)))

    def tile(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The features of a tile, and their counts by feature and map."""
        inside = slice(self.edges[i], self.edges[i + 1])
        codes, place = np.unique(self.code[inside], return_inverse=True)
        rows = self.rows(i)
        counts = np.zeros((len(codes), rows.stop - rows.start), np.int32)
        counts[place, self.row[inside] - rows.start] = self.count[inside]
        return codes, counts

    def bounds(self, other: Tiles, i: int) -> np.ndarray:
        """What no pair of a map of ``other``'s tile ``i`` and one of each tile here exceeds."""
        shared = np.minimum(self.high, other.high[i]).sum(axis=1)
        either = np.maximum(self.low, other.low[i]).sum(axis=1)
        return np.where(either > 0, shared / np.maximum(either, 1), 1.0)

    def similarities(self, i: int, other: Tiles, j: int) -> np.ndarray:
        """All similarities of tile ``i`` here and tile ``j`` of ``other``; two empty maps are equal."""
        (codes, counts), (other_codes, other_counts) = self.tile(i), other.tile(j)
        shared = np.zeros((counts.shape[1], other_counts.shape[1]), np.int32)
        for a, b in zip(*np.intersect1d(codes, other_codes, assume_unique=True, return_indices=True)[1:]):
            shared += np.minimum(counts[a][:, None], other_counts[b])
        either = self.total[self.rows(i)][:, None] + other.total[other.rows(j)] - shared
        return np.where(either > 0, shared / np.maximum(either, 1), 1.0)


def two_sides(batches: Iterator[pa.RecordBatch], tile: int) -> tuple[pa.Table, Tiles, pa.Table, Tiles]:
    """The rows of both parts that ``compared`` pairs, in the order of their tiles; the same twice for a part alone."""
    rows = pa.Table.from_batches(batches)
    sides = [side for side in (rows.filter(rows["left"]), rows.filter(pc.invert(rows["left"]))) if len(side)]
    maps = [pa.concat_arrays(side["features"].chunks) for side in sides]
    found = pc.value_counts(pa.concat_arrays([m.keys for m in maps]))
    names = found.field("values").take(pc.sort_indices(found.field("counts"), sort_keys=[("", "descending")]))
    tiles = [Tiles(m, names, tile) for m in maps]
    ordered = [(side.drop_columns("features").take(pa.array(t.order)), t) for side, t in zip(sides, tiles)]
    return *ordered[0], *ordered[-1]
