"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its runs of five words.  Its signature is a
BagMinHash: every shingle runs one Poisson process for each doubling of its
count; a point falls on one signature component at a time and at a height
within the doubling, and only points below the shingle's count exist in that
document.  Each component keeps its earliest point.  Two documents then agree in
a component with a probability equal to their weighted Jaccard similarity.

Bands of the signature gather candidates.  A band's group is first tied together
through one member; after that only pairs that could still join two different
classes, and whose whole signatures are alike, are compared, so a large group of
copies never becomes all of its pairs.  Documents of such groups get a second, longer
signature for this, which tells pairs below the limit from those above it.
Every link is verified on the multisets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from assayframe.functions.shipping import ship_by_value
from assayframe.llm.common import documents, staged
from assayframe.llm.tokens import hashed_tokens, mix
from assayframe.operators.components import connected_components

ship_by_value(__name__)

SHINGLE = 5
SIMILARITY = 0.8
LIMIT = SIMILARITY - 1e-9  # for sums that end a bit lower
#: A pair at the similarity limit shares none of the bands about once in 30,000 times.
BANDS, ROWS = 34, 6
M = BANDS * ROWS
#: Signature components that a pair shares before it is compared in full; a pair at
#: the similarity limit shares 163 of the 204 on average, and fewer than this about once in 4,000 times.
MIN_COMMON = 143
#: Components of a longer signature, of which one bit each is kept, and bits that a pair shares before it is
#: compared in full.  A pair at the limit shares 922 on average, and fewer than this about once in 4,000 times.
LONG, MIN_BITS = 1024, 888


def shingle_counts(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, shingle hash and count of every distinct shingle, sorted by row and hash.

    ``flat`` holds the word hashes of all rows, ``offsets`` where each row begins.  A
    row of fewer than ``SHINGLE`` words has all of them as its only shingle.
    """
    size = np.diff(offsets)
    padded = np.concatenate([flat, np.zeros(SHINGLE, np.uint64)])
    row = np.repeat(np.arange(len(size)), size)
    left = offsets[1:][row] - np.arange(len(flat))  # words from here to the text's end
    total = np.zeros(len(flat), np.uint64)
    for i in range(SHINGLE):
        total = mix(total * np.uint64(31) + np.where(left > i, padded[i : i + len(flat)], np.uint64(0)))
    first = np.arange(len(flat)) == offsets[:-1][row]
    keep = (left >= SHINGLE) | (first & (size[row] < SHINGLE))
    row, total = row[keep], total[keep]
    # One sort brings equal shingles of a row together: the row, then 44 bits of hash.
    key = np.sort((row.astype(np.uint64) << np.uint64(44)) | (total >> np.uint64(20)))
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    counts = np.diff(np.append(starts, len(key)))
    key = key[starts]
    return (key >> np.uint64(44)).astype(np.int64), key & np.uint64(2**44 - 1), counts


def signatures(n: int, row: np.ndarray, shingle: np.ndarray, count: np.ndarray, m: int = M) -> np.ndarray:
    """BagMinHash signatures of ``n`` rows, as an array of (n, m) point times."""
    best = np.full(n * m, np.inf)
    parts = []
    low = 0  # the process for counts above low, up to high
    while len(shingle):
        high = max(1, 2 * low)
        parts.append((row, mix(shingle * np.uint64(64) + np.uint64(high.bit_length())), count, np.full(len(row), low), np.full(len(row), high - low)))
        more = count > high
        row, shingle, count, low = row[more], shingle[more], count[more], high
    if not parts:
        return best.reshape(n, m)
    row, seed, count, low, width = (np.concatenate(x) for x in zip(*parts))
    time, unit = np.zeros(len(row)), 2.0**-53
    while len(row):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p((seed >> np.uint64(11)) * -unit) / width
        other = mix(seed)
        place = row * m + ((other >> np.uint64(32)) * np.uint64(m) >> np.uint64(32)).astype(np.int64)
        height = low + (other & np.uint64(2**32 - 1)) * 2.0**-32 * width
        real = height < count
        np.minimum.at(best, place[real], time[real])
        # A process ends once it is later than all components of its row.
        on = time < best.reshape(n, m).max(axis=1)[row]
        row, seed, count, low, width, time = (x[on] for x in (row, seed, count, low, width, time))
    return best.reshape(n, m)


def band_values(signature: np.ndarray) -> np.ndarray:
    """One hash for each band; times are rounded, as processors differ in a logarithm's last bit."""
    bits = signature.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(signature), BANDS, ROWS)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for i in range(ROWS):
        total = mix(total * np.uint64(31) + bits[:, :, i])
    return total.view(np.int64)


def sketches(signature: np.ndarray) -> np.ndarray:
    """A 32-bit value for each component, which names the component and 16 bits of its time."""
    bits = mix(signature.astype(np.float32).view(np.uint32).astype(np.uint64)) >> np.uint64(48)
    return (np.arange(M, dtype=np.uint64) << np.uint64(16) | bits).astype(np.int32)


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, places, words, _ in hashed_tokens(batch["text"]):
            part = batch.slice(row, len(places) - 1)
            signature = signatures(len(part), *shingle_counts(words, places))
            full = np.diff(places) > 0  # a text without words resembles no other
            copies = [
                hashlib.md5(words[a:b].tobytes() if b > a else b" " + (text.as_py() or "").encode()).digest()
                for a, b, text in zip(places, places[1:], part["text"])
            ]
            lists = lambda values, n: pa.ListArray.from_arrays(np.append(0, np.cumsum(full * n)).astype(np.int32), values[full].reshape(-1))
            columns = [part["doc_id"], pa.array(copies, pa.binary()), lists(band_values(signature), BANDS), lists(sketches(signature), M)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "bands", "sketch"])


def banded(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``copy`` (equal for texts of the same words, or equal texts without words), ``bands`` and ``sketch``."""
    return docs.select("doc_id", "text").mapInArrow(_band_batches, "doc_id bigint, copy binary, bands array<bigint>, sketch array<int>")


def _bit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), 500):
            batch = whole.slice(at, 500)
            for row, places, words, _ in hashed_tokens(batch["text"]):
                times = signatures(len(places) - 1, *shingle_counts(words, places), LONG).astype(np.float32).view(np.uint32)
                bits = np.packbits((mix(times.astype(np.uint64)) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(bits)), pa.array(list(bits), pa.list_(pa.int64()))], ["doc", "bits"])


def long_signatures(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc`` and ``bits``, one bit for each of ``LONG`` components, of the documents whose ids are in ``ids`` (``doc``)."""
    ids = staged(ids.select(F.col("doc").alias("doc_id")).distinct(), "unsettled-ids")
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return texts.mapInArrow(_bit_batches, "doc bigint, bits array<bigint>").groupBy("doc").agg(F.first("bits").alias("bits"))


def shared_bits(a: str, b: str) -> Column:
    different = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return LONG - F.aggregate(different, F.lit(0), lambda total, n: total + n)


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, places, words, _ in hashed_tokens(batch["text"]):
            lists = pa.ListArray.from_arrays(places.astype(np.int32), words.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(lists)), lists], ["doc_id", "words"])


def flattened(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and where each row's begin."""
    offsets = words.offsets.to_numpy().astype(np.int64)
    return words.values.to_numpy().view(np.uint64)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), 1000):
            batch = whole.slice(at, 1000)
            sides = [shingle_counts(*flattened(batch[c])) for c in ("left_words", "right_words")]
            keys = [(row.astype(np.uint64) << np.uint64(44)) | shingle for row, shingle, _ in sides]
            _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            n = len(batch)
            common = np.bincount(sides[0][0][i], np.minimum(sides[0][2][i], sides[1][2][j]), n)
            total = sum(np.bincount(row, count, n) for row, _, count in sides) - common
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(common / np.maximum(total, 1))], ["a", "b", "similarity"])


def compared(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``: document ids) with the weighted Jaccard similarity of their multisets."""
    ids = staged(pairs.select("a").union(pairs.select("b")).distinct().toDF("doc_id"), "pair-ids")
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    words = staged(texts.mapInArrow(_word_batches, "doc_id bigint, words array<bigint>"), "pair-words")
    side = lambda key, name: words.select(F.col("doc_id").alias(key), F.col("words").alias(name))
    joined = pairs.join(side("a", "left_words"), "a").join(side("b", "right_words"), "b")
    return joined.select("a", "b", "left_words", "right_words").mapInArrow(_similar, "a bigint, b bigint, similarity double")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``class_id``, the smallest id of its class.

    Documents of the same words are in one class, as are documents linked by a chain
    of pairs whose shingle multisets have a weighted Jaccard similarity of at least
    0.8.  Null and empty texts are equal; other texts without words need to be equal
    exactly.  Rows without an id are in no class (null).  Other columns are ignored.
    """
    bands = staged(banded(docs.filter("doc_id is not null").select("doc_id", "text")), "bands")
    copies = staged(bands.groupBy("copy").agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "distinct-texts")
    members = copies.select("doc", F.explode("bands").alias("band"))

    # Tie each group of a band to its most central member: the one with most company in all its bands.
    groups = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    grouped = staged(members.join(groups, "band"), "band-groups")
    central = grouped.join(grouped.groupBy("doc").agg(F.sum("n").alias("company")), "doc")
    centres = central.groupBy("band").agg(F.max_by("doc", F.struct("company", "doc")).alias("centre"))
    ends = [F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")]
    tied = staged(grouped.join(centres, "band").select("band", "doc", *ends), "tied")
    near = staged(compared(docs, staged(tied.filter("a != b").select("a", "b").distinct(), "pairs")), "compared")
    links = near.filter(F.col("similarity") >= LIMIT).select("a", "b")
    classes = staged(connected_components(links, "a", "b"), "classes")

    # What is left are pairs between different classes of one group.  The largest class is not paired with itself,
    # and two members whose distances from the centre differ too much are too far from each other.
    label = F.coalesce("component", "doc").alias("class")
    away = (1 - F.coalesce("similarity", F.lit(1.0))).alias("away")
    labelled = tied.join(near, ["a", "b"], "left").join(classes, F.col("doc") == F.col("node"), "left")
    labelled = staged(labelled.select("band", "doc", away, label), "labelled")
    sizes = labelled.groupBy("band", "class").count()
    largest = sizes.groupBy("band").agg(F.max_by("class", "count").alias("largest"), F.count("*").alias("n")).filter("n > 1").drop("n")
    left = staged(labelled.join(largest, "band"), "unsettled")
    columns = ["band", "doc", "away", "class", "bands", "sketch", "bits"]
    open_ = left.join(copies.select("doc", "bands", "sketch"), "doc").join(staged(long_signatures(docs, left), "long-signatures"), "doc")
    open_ = staged(open_.select(*columns, (F.col("class") == F.col("largest")).alias("main")), "open-groups")
    few = open_.filter("not main").select(*(F.col(c).alias(f"other_{c}") for c in columns))
    apart = (F.col("class") != F.col("other_class")) & (F.col("main") | (F.col("doc") < F.col("other_doc")))
    apart &= F.abs(F.col("away") - F.col("other_away")) <= 1 - LIMIT
    alike = (shared_bits("bits", "other_bits") >= MIN_BITS) & (F.size(F.array_intersect("sketch", "other_sketch")) >= MIN_COMMON)
    once = F.array_min(F.array_intersect("bands", "other_bands")) == F.col("band")  # not again in each band that the pair shares
    across = open_.join(few, (F.col("band") == F.col("other_band")) & apart & alike & once)
    pair = [F.least("doc", "other_doc").alias("a"), F.greatest("doc", "other_doc").alias("b")]
    across = staged(across.select(*pair).join(links, ["a", "b"], "left_anti"), "pairs")
    more = staged(compared(docs, across).filter(F.col("similarity") >= LIMIT).select("a", "b"), "links")
    if not more.isEmpty():
        classes = staged(connected_components(links.union(more), "a", "b"), "classes")

    chosen = copies.join(classes, F.col("doc") == F.col("node"), "left").select("copy", F.coalesce("component", "doc").alias("class_id"))
    known = bands.select("doc_id", "copy").join(staged(chosen, "text-classes"), "copy").select("doc_id", "class_id")
    return known.union(docs.filter("doc_id is null").select("doc_id", F.lit(None).cast("bigint")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class, that of the smallest id; columns unchanged, rows without an id are kept."""
    classes = staged(duplicate_classes(docs), "document-classes")
    surplus = classes.filter("doc_id != class_id").select("doc_id").distinct()
    kept = docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
    repeated = staged(classes.filter("doc_id = class_id").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").union(once).select(docs.columns)


def near_duplicate_classes(spark, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(documents(spark, sf_dir))
