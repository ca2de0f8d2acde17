"""Vectorised words, shingles and byte slices of Arrow text batches.

A word is a run of bytes other than the six ASCII white-space characters, with A-Z lower-cased.
Words are handled as 64-bit hashes of all their bytes, computed for a whole slice of texts at
once, so a task never loops over words in Python. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20  # text handled at once; one longer text makes a slice of its own

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting: much faster here than the hash table of np.unique."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of about SLICE_BYTES: (first row, bytes, row offsets)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word of a slice, and where each row's words begin and end.

    ``between`` tells for each byte value whether it separates words.
    """
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes, with A-Z lower-cased unless told otherwise."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    total = np.concatenate([[0], np.cumsum(lengths)])
    place = np.arange(total[-1]) - np.repeat(total[:-1], lengths)
    power = np.cumprod(np.full(int(lengths.max()), 0x2545F4914F6CDD1D, dtype=np.uint64))
    chars = data[place + np.repeat(starts, lengths)]
    value = _LETTER[_LOWER[chars] if lower else chars] * power[place]
    run = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(value, dtype=np.uint64)])
    return mix((run[total[1:]] - run[total[:-1]]) ^ (lengths.astype(np.uint64) * _STEP))


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts of spans, with A-Z lower-cased."""
    lengths = ends - starts
    total = np.concatenate([[0], np.cumsum(lengths)])
    chars = _LOWER[data[np.arange(total[-1]) - np.repeat(total[:-1] - starts, lengths)]]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(total.astype(np.int64)), pa.py_buffer(chars)).cast(pa.string())


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice and each row's bounds among them."""
    starts, ends, bounds = word_spans(data, offsets)
    return hash_spans(data, starts, ends), bounds


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles of ``size`` words as sorted hashes, and the rows' bounds.

    A row with fewer words has its whole sequence as its only shingle; one without words none.
    """
    counts = np.diff(bounds)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), n)
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) - first[row] + bounds[row]
    left = bounds[row + 1] - at
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        part = padded[at + k] * np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
        value += part if k == 0 else np.where(left > k, part, np.uint64(0))
    value = mix(value)
    parts = [distinct(value[first[i] : first[i + 1]]) for i in range(len(n))]
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    return (np.concatenate(parts) if parts else value), np.concatenate([[0], np.cumsum(sizes)])
