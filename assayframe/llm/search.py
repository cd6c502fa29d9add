"""Ranked search of all documents for a set of queries.

A term's impact on a document is its rarity times its saturated count.  For a
block of queries, each document folds the impacts of their terms into a sketch: a
few hundred coordinates, each the maximum over the terms that hash to it.  One
matrix product of sketches and queries bounds every score from above.  Documents
are then scored exactly in the order of their bounds, until the next bound stays
below the worst score that is still kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from assayframe.functions.shipping import ship_by_value
from assayframe.llm.common import documents
from assayframe.llm.tokens import hashed_tokens
from assayframe.sources.tables import read_table

ship_by_value(__name__)

#: Coordinates of a document's sketch.
COORDINATES = 1024
#: Queries that one pass over the documents answers; more are answered in further passes.
QUERIES_PER_PASS = 1000
#: Documents that are scored exactly before the threshold is looked at again.
STEP = 64
NO_ID = np.iinfo(np.int64).max


class Queries:
    """A block of queries: the hashes of their terms, and how often each query has each term."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["item_id"].combine_chunks()
        terms = rows["terms"].combine_chunks()
        self.terms, which = np.unique(terms.flatten().to_numpy().view(np.uint64), return_inverse=True)
        query = np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy()))
        pairs, self.counts = np.unique(query * len(self.terms) + which, return_counts=True)
        query, self.held = np.divmod(pairs, max(len(self.terms), 1))
        self.starts = np.searchsorted(query, np.arange(len(terms) + 1))
        self.lookups = np.zeros((COORDINATES, len(terms)))
        np.add.at(self.lookups, (self.held % COORDINATES, query), self.counts)

    def numbers(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the tokens that a query has, and the numbers of their terms."""
        at = np.minimum(np.searchsorted(self.terms, tokens), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == tokens)
        return hit, at[hit]


def _statistics(queries: Queries):
    """For each query term the documents that hold it; then all documents with terms and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries.terms) + 2, np.int64)
        for batch in batches:
            for _, places, tokens, _ in hashed_tokens(batch["text"]):
                sizes = np.diff(places)
                hit, term = queries.numbers(tokens)
                row = np.repeat(np.arange(len(sizes)), sizes)[hit]
                total[:-2] += np.bincount(np.unique(row * len(queries.terms) + term) % len(queries.terms), minlength=len(queries.terms))
                total[-2:] += np.count_nonzero(sizes), len(tokens)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    return count


class Scores:
    """Impacts of the query terms on some documents, their sketches and exact scores."""

    def __init__(self, queries: Queries, weights: np.ndarray, documents: int, length: int, places: np.ndarray, tokens: np.ndarray) -> None:
        self.queries = queries
        sizes = np.diff(places)
        hit, term = queries.numbers(tokens)
        row = np.repeat(np.arange(len(sizes)), sizes)[hit]
        self.keys, n = np.unique(row * len(weights) + term, return_counts=True)
        row, term = np.divmod(self.keys, len(weights))
        scale = 100 - 75 + (75 * sizes * documents) // length
        self.impacts = weights[term] * ((1_000_000_000 * n) // (1000 * n + 8 * scale[row]))
        sketches = np.zeros((len(sizes), COORDINATES))
        np.maximum.at(sketches.reshape(-1), row * COORDINATES + term % COORDINATES, self.impacts.astype(float))
        self.bounds = sketches @ queries.lookups  # whole numbers below 2**53: nothing is rounded

    def exact(self, query: int, rows: np.ndarray) -> np.ndarray:
        part = slice(*self.queries.starts[query : query + 2])
        wanted = rows[:, None] * len(self.queries.terms) + self.queries.held[part]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.impacts[at], 0) @ self.queries.counts[part]


def _best(queries: Queries, weights: np.ndarray, documents: int, length: int, most: int):
    """The ``most`` best documents of a partition for each query."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept scores and ids of each query, best first; a score of 0 is a free place.
        scores = np.zeros((len(queries.ids), most), np.int64)
        ids = np.full((len(queries.ids), most), NO_ID)
        for batch in batches:
            names = batch["doc_id"].fill_null(NO_ID).to_numpy()
            for first, places, tokens, _ in hashed_tokens(batch["text"]):
                found = Scores(queries, weights, documents, length, places, tokens)
                for query in np.flatnonzero(found.bounds.max(axis=0) >= np.maximum(scores[:, -1], 1)):
                    bounds = found.bounds[:, query]
                    rows = np.flatnonzero(bounds >= max(scores[query, -1], 1))
                    rows = rows[np.argsort(-bounds[rows], kind="stable")]
                    for at in range(0, len(rows), STEP):
                        if bounds[rows[at]] < scores[query, -1]:
                            break
                        some = rows[at : at + STEP]
                        score = np.concatenate([scores[query], found.exact(query, some)])
                        name = np.concatenate([ids[query], names[first + some]])
                        top = np.lexsort((name, -score))[:most]
                        scores[query], ids[query] = score[top], name[top]
        query, place = np.nonzero(scores)
        kept = ids[query, place]
        yield pa.RecordBatch.from_arrays(
            [queries.ids.take(pa.array(query)), pa.array(kept, mask=kept == NO_ID), pa.array(scores[query, place])], ["item_id", "doc_id", "score"]
        )

    return rank


def search(docs: DataFrame, items: DataFrame, most: int = 10, per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Equal scores rank by ascending ``doc_id`` (a bigint), null ids last.  Only scores
    above 0 count, so an item without words, or whose words no document has, gets no
    row; nor do null and empty texts.  Repeated items count once, and different texts of
    one ``item_id`` are searched for together.  Repeated documents rank one by one.
    Terms are told apart by 64-bit hashes.  Other columns are ignored.
    """
    hashes = lambda texts: pa.array([w[a:b].view(np.int64) for _, at, w, _ in hashed_tokens(texts) for a, b in zip(at, at[1:])], pa.list_(pa.int64()))
    terms = F.flatten(F.collect_list(F.arrow_udf(hashes, "array<bigint>")("text")))
    wanted = items.select("item_id", "text").distinct().groupBy("item_id").agg(terms.alias("terms")).filter(F.size("terms") > 0)
    passes = -(-wanted.count() // per_pass)
    kind = items.select("item_id").schema["item_id"].dataType.simpleString()
    texts, found = docs.select("doc_id", "text"), None
    for k in range(passes):
        queries = Queries(wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow())
        if not len(queries.ids):
            continue
        counted = texts.select("text").mapInArrow(_statistics(queries), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        held = np.zeros(len(queries.terms) + 2, np.int64)
        held[counted["term"].to_numpy()] = counted["n"].to_numpy()
        n, length = int(held[-2]), int(held[-1])
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in held[:-2]], np.int64)
        best = texts.mapInArrow(_best(queries, weights, n, max(length, 1), most), f"item_id {kind}, doc_id bigint, score bigint")
        found = best if found is None else found.union(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark, sf_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item of the same folder."""
    return search(documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))
