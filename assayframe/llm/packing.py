"""Packing tokenised documents into sequences of one length, with a certified bin count.

Pieces are dealt to partitions at random, and each is packed best fit decreasing.
Dual feasible functions give a lower bound on the sequences that a partition's
pieces need.  A partition that reaches its bound is final.  From the others, all
sequences that are not full are opened again; their pieces are exchanged between
those partitions and packed anew, for as long as that saves sequences.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from assayframe.functions.shipping import ship_by_value
from assayframe.llm.common import documents, staged

ship_by_value(__name__)

CAPACITY = 2048
#: Pieces that one task packs, on average.
PIECES_PER_TASK = 20_000
#: Id that ends every document.
END = 0

#: The split pattern of the byte-level vocabulary and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: White space of this length is beyond what the split pattern's engine can step back through.
LONG_SPACE = re.compile(r"\s{10000}")


def read_ranks(folder: str) -> dict[bytes, int]:
    """The byte sequences of the vocabulary and their ids."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of every text, with ``END`` at their end, in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start`` (ids before it), ``length`` and ``ids``
    (unsigned 32-bit little-endian).  Only the first piece of several may be shorter.
    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.  A null text is empty.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(folder))
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        rules = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens=SPECIAL)
        patient = functools.cache(lambda: tokenizers.Tokenizer.from_str(rules.value))  # slower, for any text

        def encoded(text: str) -> list[int]:
            if LONG_SPACE.search(text):
                return patient().encode(text, add_special_tokens=False).ids
            return tokenizer.encode(text, allowed_special="all")

        for whole in batches:
            for at in range(0, len(whole), 500):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in whole.slice(at, 500).columns)):
                    ids = np.array(encoded(text or "") + [END], "<u4")
                    start = 0
                    for piece, stop in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                        rows.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes()))
                        start = stop
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def lower_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Sequences that pieces of these lengths need at least, by the best of two families of dual feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1)
    x = np.arange(capacity + 1)
    best = -(-int(count @ x) // capacity)
    for least in range(1, capacity // 2 + 1):  # short pieces are ignored, long ones fill a sequence
        value = capacity * count[capacity - least + 1 :].sum() + (count * x)[least : capacity - least + 1].sum()
        best = max(best, -(-int(value) // capacity))
    for k in range(1, 33):  # lengths are rounded to multiples of 1/k
        value = np.where((k + 1) * x % capacity == 0, k * x, (k + 1) * x // capacity * capacity)
        best = max(best, -(-int(count @ value) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece by best fit decreasing, and what the sequences hold."""
    sequence, offset, held = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has room for r ids
    for k in np.argsort(-lengths, kind="stable"):
        n = int(lengths[k])
        fits = rooms >> n
        if fits:
            left = n + (fits & -fits).bit_length() - 1
            s = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
        else:
            left, s = capacity, len(held)
            held.append(0)
        sequence[k], offset[k] = s, held[s]
        held[s] += n
        if left > n:
            room[left - n].append(s)
            rooms |= 1 << (left - n)
    return sequence, offset, np.array(held, np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (any columns, with a ``length`` of 1 to ``capacity``) with their places.

    Adds ``sequence_id``, ``offset`` and ``certified``: whether the lower bound proves
    that the sequences packed together with this one are as few as possible.  All
    columns pass through the tasks, so large ones are better joined afterwards.
    """
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    kind += ", sequence_id bigint, offset bigint, certified boolean, open boolean"

    def packed(rows: DataFrame, n: int, turn: int) -> DataFrame:
        parts = n // PIECES_PER_TASK + 1

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = [b for b in batches if len(b)]
            if not batches:
                return
            table = pa.Table.from_batches(batches)
            lengths = table["length"].to_numpy()
            sequence, offset, held = best_fit(lengths, capacity)
            certified = len(held) == lower_bound(lengths, capacity)
            first = (turn << 56) + (TaskContext.get().partitionId() << 32)
            added = [sequence + first, offset, np.full(len(lengths), certified), (held[sequence] < capacity) & (not certified)]
            for name, values in zip(["sequence_id", "offset", "certified", "open"], added):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches(10_000)

        return staged(rows.repartition(parts, F.rand(turn)).mapInArrow(fill, kind), "packed")

    done = packed(pieces, pieces.count(), 0)
    result = done.filter("not open")
    left, turn = done.filter("open"), 0
    while True:
        before = left.agg(F.count("*").alias("pieces"), F.count_distinct("sequence_id").alias("sequences")).first()
        if not before["pieces"]:
            break
        turn += 1
        again = packed(left.select(pieces.columns), before["pieces"], turn)
        if again.select("sequence_id").distinct().count() >= before["sequences"]:
            result = result.union(left)
            break
        result, left = result.union(again.filter("not open")), again.filter("open")
    return result.drop("open")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place, its ids given by their checksum."""
    return placed_pieces(documents(spark, sf_dir))


def placed_pieces(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` of all texts' pieces."""
    pieces = token_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(staged(pieces, "pieces"))
