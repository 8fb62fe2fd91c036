"""Words of Arrow text columns as NumPy arrays: positions and 64-bit keys.

A word is a maximal run of bytes other than the six ASCII white-space
characters, so texts are never turned into one Python object per word. Equal
words have equal keys everywhere, on every machine; different words share a
64-bit key only by a hash collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: UTF-8 bytes handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 20
_SPAN = 1 << 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every output bit depends on every input bit."""
    keys = keys ^ (keys >> np.uint64(30))
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: np.uint64) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(_MULTIPLIER), of(_INVERSE)


def range_keys(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A key of values[start:end] for each range; ranges come in rising order.

    uint8 values are bytes, uint64 values are keys. Sums are taken over short
    spans, so memory stays small beside the values.
    """
    keys = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        first = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, first + _SPAN, "right")))
        span = values[first : ends[upto - 1]]
        up, down = _powers(_SPAN if len(span) <= _SPAN else 1 << int(len(span)).bit_length())
        terms = _BYTE_KEYS[span] if span.dtype == np.uint8 else span
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(terms * up[: len(span)], out=sums[1:])
        begin = starts[done:upto] - first
        keys[done:upto] = (sums[ends[done:upto] - first] - sums[begin]) * down[begin]
        done = upto
    return mix(keys)


@dataclass
class Words:
    """Words of several texts in order; word i is data[start[i]:end[i]] of text row[i]."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: Index of each text's first word, and the number of words at the end.
    first: np.ndarray
    #: Byte position where each text begins, and the number of bytes at the end.
    offsets: np.ndarray

    def keys(self) -> np.ndarray:
        return range_keys(self.data, self.start, self.end)

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and each text's position in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; lower folds A-Z only."""
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    solid = ~SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edge] |= solid[edge]
    closes[edge - 1] |= solid[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, np.repeat(np.arange(len(texts)), np.diff(first)), start, end, first, offsets)


def slices(batch: pa.RecordBatch, column: str, times: int = 1) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, with at most `times` SLICE_BYTES of text unless one row has more."""
    _, offsets = utf8(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + times * SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto


def window_keys(keys: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and key of every run of `size` consecutive words that lies in one text."""
    if len(keys) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(row[: len(row) - size + 1] == row[size - 1 :])
    return at, range_keys(keys, at, at + size)


def join_kept(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    solid = ~SPACE[words.data]
    taken = solid.copy()
    taken[solid] = np.repeat(keep, words.end - words.start)
    kept = np.flatnonzero(keep)
    inner = kept[:-1][words.row[kept[:-1]] == words.row[kept[1:]]]
    data = words.data.copy()
    data[words.end[inner]] = 32
    taken[words.end[inner]] = True
    sizes = np.zeros(len(taken) + 1, np.int64)
    np.cumsum(taken, out=sizes[1:])
    offsets = sizes[words.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[taken]))
