"""Words, word hashes and shingles of whole Arrow text columns as NumPy arrays.

Inside a task, text arrives as Arrow batches.  These helpers treat a batch as one byte
array, so splitting and hashing run at memory speed without a Python object per word.
A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``; ``A-Z`` count as ``a-z``.
Equal byte strings always get equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words in a shingle.
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_COMBINE = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 20

_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, _BLOCK + 4096)
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h = h * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``most_bytes`` bytes.

    Yields (first row, offsets, bytes) with offsets starting at 0; nulls are empty.  A text
    longer than ``most_bytes`` forms a run of its own.
    """
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield row, offsets[row:stop + 1] - offsets[row], data[offsets[row]:offsets[stop]]
        row = stop


def split_words(data: np.ndarray, offsets: np.ndarray,
                between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (n + 1 values).

    ``between`` marks the bytes that separate words.
    """
    word = ~between[data]
    begin, end = word.copy(), word.copy()
    begin[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begin[heads] = word[heads]
    end[tails] = word[tails]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end), starts ascending; ``fold`` ignores ASCII case."""
    codes = _FOLDED if fold else _CODES
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(starts, starts[i] + _BLOCK))
        low, high = int(starts[i]), int(ends[i:j].max())
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[:-1], out=sums[1:])
        at = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[at]) * down[at]
        i = j
    return mix(out)


def shingles(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, in order, and each text's first index.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(made)])
    out = np.empty(at[-1], np.uint64)
    if len(words) >= size:
        rolled = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            rolled = rolled * _COMBINE + words[k:len(words) - size + 1 + k]
        row = np.repeat(np.arange(len(counts)), np.where(counts >= size, made, 0))
        full = counts >= size
        source = np.arange(len(row)) - np.concatenate([[0], np.cumsum(np.where(full, made, 0))])[row] + first[row]
        target = np.arange(len(row)) - np.concatenate([[0], np.cumsum(np.where(full, made, 0))])[row] + at[row]
        out[target] = rolled[source]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = whole * _COMBINE + words[first[short] + k]
        out[at[short]] = whole
    return mix(out), at


def text_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Case-folded word shingles of a slice of texts (see ``shingles``)."""
    starts, ends, first = split_words(data, offsets)
    return shingles(hash_spans(data, starts, ends), first)


def distinct_in_rows(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order; ``at`` holds row bounds (n + 1 values)."""
    values = values.copy()
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[at[:-1][at[:-1] < at[1:]]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[at]


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give any span's fingerprint: ``(sums[end] - sums[start]) * down[start]``."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:-1], out=sums[1:])
    return sums, down
