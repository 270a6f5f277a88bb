"""Hashes of the words of many texts at once, straight from Arrow's buffers.

A word is a run of bytes other than the six ASCII white-space characters, with
A-Z read as a-z.  All other characters count as they are, so the bytes of a
UTF-8 text can be hashed without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"

_RANDOM = np.random.default_rng(20_11)
# A random odd value for each byte; white space weighs nothing.
_WEIGHT = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WEIGHT[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = _WEIGHT[np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)]
_WEIGHT[np.frombuffer(SPACES, np.uint8)] = 0
IS_SPACE = np.zeros(256, bool)
IS_SPACE[np.frombuffer(SPACES, np.uint8)] = True
# White space, ASCII punctuation and control characters; digits and letters form words.
NOT_WORD = np.array([chr(b) < "\x80" and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        step = np.full((2, max(n, 1 << 20)), [[_BASE], [_UNBASE]], dtype=np.uint64)
        step[:, 0] = 1
        _powers = tuple(np.multiply.accumulate(step, axis=1))
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and the last ends. Null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(batch: pa.RecordBatch, column: str = "text", most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most that many bytes of text (or one row), to bound memory."""
    sizes = batch.column(column).fill_null("").cast(pa.large_string())
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def word_spans(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which words start, and for each text the index of its first word (and the total)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    space = breaks[data]
    fresh = np.empty(len(data), bool)
    fresh[0] = True
    fresh[1:] = space[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(fresh & ~space)
    return starts, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and for each text the index of its first word (and the total).

    ``breaks`` tells for each byte whether it separates words.
    """
    starts, first = word_spans(data, bounds, breaks)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    up, down = powers(len(data))
    weight = np.where(breaks, np.uint64(0), _WEIGHT)
    sums = np.add.reduceat(weight[data] * up, starts)
    return mixed(sums * down[starts]), first


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of that many words; a shorter text is one run."""
    hashes, first = word_hashes(*text_bytes(texts))
    factors = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs += hashes[k : k + len(runs)] * factors[k]
    runs = mixed(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(runs[a : b - words + 1]))
        elif b > a:
            sets.append(mixed((hashes[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def as_lists(arrays: list[np.ndarray], kind: pa.DataType | None = None) -> pa.Array:
    """Arrow lists from numpy arrays; unsigned 64-bit values keep their bits as signed ones."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
