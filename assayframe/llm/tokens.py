"""Hashes of the tokens of whole text columns, computed on their bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from assayframe.functions.shipping import ship_by_value

ship_by_value(__name__)

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

#: For each byte its kind of token: 0 separates tokens; others form one with neighbours of their kind.
WORDS = np.array([1 if b > 127 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
WORDS_AND_MARKS = np.array([1 if b > 127 or chr(b).isalnum() else 2 if 32 < b < 127 else 0 for b in range(256)], np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
AS_IS = np.arange(256, dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1, modulo 2**64."""
    steps = np.full(max(n, 1), base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def hashed_tokens(texts: pa.Array, kinds: np.ndarray = WORDS, fold: np.ndarray = LOWER, stems: Iterable[int] = (), most: int = 1 << 20) -> Iterator[tuple]:
    """Token hashes of ``texts``, in parts of about ``most`` bytes and at least one text.

    Each part is its first row, the places where the tokens of its rows begin (one
    more than it has rows), the hashes and, for each length in ``stems``, the hashes
    of so many first bytes of the tokens (of all bytes, if a token has no more).
    A null text has no tokens.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    forward, backward = powers(BASE, most), powers(INVERSE, most)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
        part, ends = data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        if len(part) > len(forward):
            forward, backward = powers(BASE, len(part)), powers(INVERSE, len(part))
        kind = kinds[part]
        edge = np.ones(len(part) + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
        edge[ends] = True
        runs = np.flatnonzero(edge)
        stops, runs = runs[1:], runs[:-1]
        keep = kind[runs] > 0
        runs, stops = runs[keep], stops[keep]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((fold[part] + np.uint64(1)) * forward[: len(part)], out=total[1:])
        hashed = lambda stop: mix((total[stop] - total[runs]) * backward[runs])
        yield row, np.searchsorted(runs, ends), hashed(stops), [hashed(np.minimum(stops, runs + n)) for n in stems]
        row = end


def row_sums(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each row's tokens; 0 for a row without tokens."""
    padded = np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])
    sums = np.add.reduceat(padded, places[:-1], axis=0)
    sums[places[1:] == places[:-1]] = 0
    return sums
