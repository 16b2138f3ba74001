"""Words, word windows and their 64-bit hashes for whole Arrow batches of text, in numpy.

A word is a maximal run of characters other than space and the control characters 0x09-0x0D.
All of those are single bytes in UTF-8, so words are found on the bytes of a batch without
building a Python string per text. Equal words have equal hashes in every process; unequal ones
differ up to chance collisions of 64-bit values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20      # texts are handled in slices of about this size
BLOCK_BYTES = 1 << 17      # spans are hashed in blocks of about this size

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each span, independent of where the span lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_MULTIPLIER, len(values)), out=sums[1:], dtype=np.uint64)
    return (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(values) + 1)[starts]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for spans in order of position."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
        out[i:j] = _range_sums(_CODES[data[first:ends[j - 1]]], starts[i:j] - first, ends[i:j] - first)
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


class Texts:
    """The bytes of several texts, one after another, and where their words lie.

    ``bounds[i]:bounds[i + 1]`` are the bytes of text i; word j is ``starts[j]:ends[j]`` and
    belongs to text ``row[j]``; ``first[i]:first[i + 1]`` are the words of text i. A null text
    has no bytes.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.n = data, bounds, len(bounds) - 1
        space = _SPACE[data]
        before = np.ones(len(data), bool)
        before[1:] = space[:-1]
        after = np.ones(len(data), bool)
        after[:-1] = space[1:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        before[inner] = True
        after[inner - 1] = True
        self.starts = np.flatnonzero(~space & before)
        self.ends = np.flatnonzero(~space & after) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.n_words = np.diff(self.first)
        self.row = np.repeat(np.arange(self.n), self.n_words)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return hash_spans(_LOWER[self.data] if lower else self.data, self.starts, self.ends)

    def windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``length`` words that lie in one text, and their hashes."""
        if len(hashes) < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.row[length - 1:] == self.row[:len(hashes) - length + 1])
        return at, mix(_range_sums(hashes, at, at + length) + np.uint64(length))

    def covered(self, at: np.ndarray, length: int) -> np.ndarray:
        """Which words lie in one of the windows that start at words ``at``."""
        n = len(self.starts) + 1
        change = np.bincount(at, minlength=n) - np.bincount(at + length, minlength=n)
        return np.cumsum(change[:-1]) > 0

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's chosen words, joined by one space."""
        starts, row = self.starts[keep], self.row[keep]
        lengths = self.ends[keep] - starts
        spaced = np.zeros(len(row), bool)
        spaced[:-1] = row[1:] == row[:-1]
        begins = np.concatenate([[0], np.cumsum(lengths + spaced)])
        at = np.repeat(starts - begins[:-1], lengths + spaced) + np.arange(begins[-1])
        body = self.data[np.minimum(at, len(self.data) - 1)] if len(at) else np.zeros(0, np.uint8)
        body[begins[1:][spaced] - 1] = 0x20
        offsets = begins[np.searchsorted(row, np.arange(self.n + 1))].astype(np.int32)
        return pa.StringArray.from_buffers(self.n, pa.py_buffer(offsets), pa.py_buffer(body))

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Sum of an integer per word over each text."""
        sums = np.concatenate([[0], np.cumsum(per_word, dtype=np.int64)])
        return sums[self.first[1:]] - sums[self.first[:-1]]


def within(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal values of the same text."""
    return mix(hashes ^ mix((row.astype(np.uint64) + np.uint64(1)) * np.uint64(_MULTIPLIER)))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of each value; nulls count as empty."""
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_string(column.type) else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into slices of about ``SLICE_BYTES`` of text (one text at least), with their words."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, bounds = text_bytes(batch.column(text))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(i, j - i), Texts(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
            i = j


def list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """A list column whose rows take ``lengths`` values each, in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)
