"""Texts as NumPy byte arrays: Arrow string columns are read in place, without Python strings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_draw = np.random.default_rng(20240501)
_CODE = _draw.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and each row's start (one more than there are rows).

    Null rows have no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def chunks(starts: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text is a range of its own."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    return _powers(base, max(2 * CHUNK_BYTES, 1 << n.bit_length()))[:n]


def word_spans(data: np.ndarray, starts: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end, row and 64-bit hash of all words, A-Z in lower case.

    A word is a longest run of bytes that ``space``, a table of 256 flags, does not mark. Words
    never cross rows.
    """
    if not len(data):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    inside = ~space[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
    change[starts] = True  # words end with their row
    cuts = np.flatnonzero(change)
    words = np.flatnonzero(inside[cuts[:-1]])
    begin, end = cuts[words], cuts[words + 1]
    powers = power(_BASE, len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[_LOWER[data]] * powers, dtype=np.uint64, out=total[1:])
    # A word's sum carries the power of its place; the inverse power takes it away.
    values = (total[end] - total[begin]) * power(_INVERSE, len(data))[begin]
    counts = np.diff(np.searchsorted(begin, starts))
    return begin, end, np.repeat(np.arange(len(counts)), counts), mix(values + (end - begin).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words between white space (space, tab, line feed, vertical tab, form
    feed, carriage return), A-Z in lower case, and the row of each word."""
    _, _, rows, hashes = word_spans(data, starts)
    return hashes, rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each row as 64-bit hashes, with their rows in order.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    counts = np.bincount(rows, minlength=n_rows)
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    place = np.arange(len(words)) - firsts[rows]
    start = (place + size <= counts[rows]) | ((place == 0) & (counts[rows] < size))
    at = np.flatnonzero(start)
    value, have = np.full(len(at), size, np.uint64), counts[rows[at]]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        value = value * np.uint64(0x9FB21C651E98DF25) + (np.where(k < have, padded[at + k], np.uint64(k)))
    own = rows[at]
    value = mix(value)
    tagged = mix(value ^ mix(own.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(tagged, kind="stable")
    again = np.zeros(len(at), bool)
    again[order[1:]] = tagged[order[1:]] == tagged[order[:-1]]
    return value[~again], own[~again]
