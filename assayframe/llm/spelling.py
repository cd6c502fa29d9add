"""Spelling variants: frequent words that are one edit away from much more frequent ones.

Every deletion and replacement of a letter is tried on every word.  Whether the
result might be a word is asked of a Bloom filter, which has a section for each
word length and sets all bits of a word in one block of 64.  The few hits are
joined with the vocabulary, which removes the filter's errors.  An insertion is a
deletion seen from the other word.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from assayframe.functions.shipping import ship_by_value
from assayframe.llm.common import staged
from assayframe.llm.tokens import BASE, INVERSE, mix, powers

ship_by_value(__name__)

#: What separates the words of a text once A-Z are lower-cased.
SEPARATORS = r"[^a-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 6, 5
#: How many times as frequent a word has to be to count as another's form.
MIN_LEAD = 5
WORDS_PER_BLOCK, BITS = 2, 5
#: Blocks (8 bytes each) of the filter that are sent to the executors at once; a larger filter takes several passes.
BLOCKS_PER_PASS = 2**21
#: Edits tried at once in a task.
EDITS = 2**20


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters in every text, A-Z lower-cased; null texts have none."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.split(lower, SEPARATORS)).alias("word"))


def vocabulary(words: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, of long enough words that occur often enough."""
    return words.filter(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_COUNT)


class Sections:
    """Where each word length has its blocks in the filter."""

    def __init__(self, lengths: dict[int, int]) -> None:
        self.sizes = {k: -(-n // WORDS_PER_BLOCK) for k, n in lengths.items()}
        ends = np.cumsum([self.sizes[k] for k in sorted(self.sizes)]).tolist()
        self.starts = dict(zip(sorted(self.sizes), [0, *ends]))
        self.total = ends[-1] if ends else 0

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of words of one length, given by their hashes."""
        spread = mix(hashes)
        block = self.starts[length] + (spread % np.uint64(self.sizes[length])).astype(np.int64)
        spread, bits = mix(spread), np.zeros(hashes.shape, np.uint64)
        for k in range(BITS):
            bits |= np.uint64(1) << ((spread >> np.uint64(6 * k)) & np.uint64(63))
        return block, bits


def by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and letters (a row for each word) of the words of each length."""
    words = np.array(words.to_pylist(), object)
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        codes = np.frombuffer("".join(words[places]).encode("utf-32-le"), np.uint32)
        yield int(length), places, codes.reshape(len(places), length)


def letter_hash(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def filter_entries(sections: Sections):
    """The block and bits of each word of the vocabulary."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, codes in by_length(batch["word"]):
                block, bits = sections.places((letter_hash(codes) * powers(BASE, length)).sum(axis=1, dtype=np.uint64), length)
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    return entries


def edits(codes: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of all words made by one deletion or replacement from words of equal length.

    Each item is the new length, the rows, places and new letters (0: deleted) of some
    edits, and their hashes.  A letter is replaced only by later ones of ``letters``: the
    other way round, the other word finds the pair.  Of equal neighbours the first is deleted.
    """
    length = codes.shape[1]
    power, values = powers(BASE, length), letter_hash(letters)
    parts = letter_hash(codes) * power
    before = np.cumsum(parts, axis=1, dtype=np.uint64)
    total = before[:, -1:]
    if length > 1:
        fresh = np.ones(codes.shape, bool)
        fresh[:, 1:] = codes[:, 1:] != codes[:, :-1]
        row, place = np.nonzero(fresh)
        yield length - 1, row, place, np.zeros(len(row), np.uint32), (before - parts + (total - before) * INVERSE)[row, place]
    width = max(1, EDITS // (len(letters) * len(codes)))
    for at in range(0, length, width):
        some = codes[:, at : at + width]
        row, place, new = np.nonzero(letters > some[:, :, None])
        yield length, row, place + at, letters[new], total[row, 0] - parts[row, place + at] + values[new] * power[place + at]


def probable_neighbours(sections: Sections, letters: np.ndarray, bits: np.ndarray, first: int):
    """Edits of each word that the blocks from ``first`` on may hold: ``word``, ``n`` and ``near``."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, places, codes in by_length(batch["word"]):
                step = max(1, EDITS // (length * max(len(letters), 1)))
                for at in range(0, len(codes), step):
                    own, near = [], []
                    for size, row, place, new, hashes in edits(codes[at : at + step], letters):
                        if size not in sections.sizes:
                            continue
                        block, wanted = sections.places(hashes, size)
                        block -= first
                        inside = np.flatnonzero((block >= 0) & (block < len(bits)))
                        hits = inside[bits[block[inside]] & wanted[inside] == wanted[inside]]
                        for i in hits:
                            word = codes[at + row[i]].tobytes().decode("utf-32-le")
                            own.append(places[at + row[i]])
                            near.append(word[: place[i]] + (chr(new[i]) if new[i] else "") + word[place[i] + 1 :])
                    rows = batch.take(pa.array(own, pa.int64()))
                    yield pa.RecordBatch.from_arrays([rows["word"], rows["n"], pa.array(near, pa.string())], ["word", "n", "near"])

    return probe


def neighbours(words: DataFrame, blocks_per_pass: int = BLOCKS_PER_PASS) -> DataFrame:
    """Pairs of words that differ by one letter inserted, deleted or replaced: ``word``, ``n``, ``near``, ``near_n``.

    Each pair comes in both orders.  ``words`` holds distinct words with their numbers ``n``.
    """
    sections = Sections({r["k"]: r["c"] for r in words.groupBy(F.length("word").alias("k")).agg(F.count("*").alias("c")).collect()})
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    letters = np.array(sorted(ord(r["letter"]) for r in letters if r["letter"]), np.uint32)
    entries = words.select("word").mapInArrow(filter_entries(sections), "block bigint, bits bigint")
    if sections.total > blocks_per_pass:
        entries = staged(entries, "word-filter")
    probable = None
    for first in range(0, max(sections.total, 1), blocks_per_pass):
        size = min(blocks_per_pass, sections.total - first)
        part = entries.filter(F.col("block").between(first, first + size - 1)).groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        bits = np.zeros(size, np.uint64)
        bits[part["block"].to_numpy() - first] = part["bits"].to_numpy().view(np.uint64)
        reached = [k for k, start in sections.starts.items() if k in sections.sizes and start < first + size and start + sections.sizes[k] > first]
        asked = words.filter(F.length("word").isin(sorted({*reached, *(k + 1 for k in reached)})))
        some = asked.mapInArrow(probable_neighbours(sections, letters, bits, first), "word string, n bigint, near string")
        probable = some if probable is None else probable.union(some)
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = probable.join(known, "near").select("word", "n", "near", "near_n")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def spelling_variants(words: DataFrame) -> DataFrame:
    """The form that each word of a vocabulary is a variant of.

    ``words`` holds distinct ``word`` with ``n``, their occurrences.  Returns ``word``,
    ``form`` (the most frequent word one edit away, of equals the first in code-point
    order, if it is at least ``MIN_LEAD`` times as frequent; else null), ``root`` (the last
    word when forms are followed; a word without a form is its own), ``n``, ``n_near`` (words
    one edit away) and ``form_n`` (the form's ``n``).  An empty vocabulary gives no rows.
    """
    words = staged(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= MIN_LEAD * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, -F.col("best.less")).alias("form_n")
    )
    found = staged(found, "word-forms")
    # Counts grow with each step to a form, so a path has few steps; each join doubles those followed.
    steps = math.log((words.agg(F.max("n")).first()[0] or 1), MIN_LEAD) + 1
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
