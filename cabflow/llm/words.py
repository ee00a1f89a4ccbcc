"""Vectorized words of Arrow text columns.

A text column arrives as one block of UTF-8 bytes with an offset per text.
Words are runs of bytes of a given class, found and hashed for the whole block
at once, so no Python code runs per word. A word never crosses a text's end.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; working arrays take about ten times as much.
SLICE_BYTES = 2 << 20

SPACES = [0x20, *range(0x09, 0x0E)]
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[SPACES] = False

# Digits, lower-case letters and everything outside ASCII.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[0x30:0x3A] = LETTERS_DIGITS[0x61:0x7B] = LETTERS_DIGITS[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

LONG_SPAN = 512

_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Words of several texts: byte spans in ``data``; text ``i`` owns words ``first[i]:first[i + 1]``
    and bytes ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def place(self) -> np.ndarray:
        """Index of each word within its text."""
        return np.arange(len(self.starts)) - np.repeat(self.first[:-1], np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and ``len + 1`` offsets into them; NULL counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Hand freed memory back to the system, so that a reused worker doesn't hold the most it ever needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or a single longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop
        release_memory()


def find_words(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Runs of ``word_bytes`` in each text; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    begins, stops = inside[:-1].copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    stops &= ~inside[1:]
    bounds = offsets[:-1][np.diff(offsets) > 0]
    begins[bounds] = inside[bounds]
    last = bounds[1:] - 1
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (in place)."""
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time; the few very long spans are hashed one by one."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray(len(data) + 1, "<u8", buffer=padded, strides=(1,))
    length = ends - starts
    h = length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = mix(h ^ (eight[starts] & _MASK[np.minimum(length, 8)]))
    for i in np.flatnonzero(length > LONG_SPAN):
        h[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    more, at = np.flatnonzero((length > 8) & (length <= LONG_SPAN)), 8
    while len(more):
        part = eight[starts[more] + at] & _MASK[np.minimum(length[more] - at, 8)]
        h[more] = mix(h[more] * np.uint64(5) ^ part)
        at += 8
        more = more[length[more] > at]
    return h


def hash_words(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.starts, words.ends)


def hash_text(word: str) -> int:
    """The hash :func:`hash_words` gives a word equal to ``word``."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])


# Odd multiplier of the rolling hash and its inverse modulo 2**64.
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every ``size`` consecutive words of one text.

    Returns the index of each window's first word and the window's hash. One
    running sum of ``hash * BASE**i`` gives every window as a difference,
    brought to a common power by ``BASE**-i``.
    """
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _powers(BASE, n), out=total[1:])
    window = (total[size:] - total[:-size]) * _powers(INVERSE, n - size + 1)
    left = np.repeat(first[1:], np.diff(first))[:n - size + 1] - np.arange(n - size + 1)
    at = np.flatnonzero(left >= size)
    return at, mix(window[at])


def covered(n: int, starts: np.ndarray, length) -> np.ndarray:
    """Which of ``n`` places lie in a span of ``length`` places from any of ``starts``."""
    step = np.zeros(n + 1, np.int64)
    np.add.at(step, starts, 1)
    np.subtract.at(step, starts + length, 1)
    return np.cumsum(step[:-1]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def cut_words(column: pa.Array, words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words and the gaps behind them; a text that loses none stays as it is."""
    data, offsets = text_bytes(column)
    first, last = runs(removed)
    text = words.text_of()
    # A run of removed words may reach into the next text: start anew there.
    heads = words.first[1:-1][(words.first[1:-1] > 0) & (words.first[1:-1] < len(removed))]
    split = np.unique(heads[removed[heads] & removed[heads - 1]])
    first, last = np.sort(np.concatenate([first, split])), np.sort(np.concatenate([last, split]))
    ends_text = last == words.first[text[first] + 1]
    stop = np.where(ends_text, words.offsets[text[first] + 1], words.starts[np.minimum(last, len(removed) - 1)])
    gone = np.zeros(len(data) + 1, np.int32)
    np.add.at(gone, words.starts[first], 1)
    np.subtract.at(gone, stop, 1)
    keep = np.cumsum(gone[:-1]) == 0
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return texts_from(data[keep], kept_before[offsets], column)


def texts_from(data: np.ndarray, offsets: np.ndarray, nulls_of: pa.Array | None = None) -> pa.Array:
    """A string column over ``data``; NULL where ``nulls_of`` is."""
    out = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    out = out.cast(pa.string())
    return pc.if_else(nulls_of.is_null(), None, out) if nulls_of is not None and nulls_of.null_count else out


def binaries(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds the next ``counts[i]`` values of ``data``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                            pa.py_buffer(np.ascontiguousarray(data))])
