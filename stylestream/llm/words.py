"""Whitespace-separated words of whole Arrow text columns as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A to Z count as a to z. All work is on the column's
UTF-8 bytes in numpy, in slices of bounded size, so one very long text costs
no more memory per byte than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Each byte's part in a hash; in a word's hash, white space has none and A to Z are as a to z.
_ANY_BYTE = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_BYTE = np.where(_SPACE, np.uint64(0), _ANY_BYTE)
_WORD_BYTE[0x41:0x5B] = _WORD_BYTE[0x61:0x7B]


class Words(NamedTuple):
    """Hashes of all words of a column, text after text; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its texts in them; a null is an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where in the bytes of texts a word begins."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    texts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[texts] = inside[texts]
    return np.flatnonzero(begins)


def hash_stretches(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, values: np.ndarray = _ANY_BYTE) -> np.ndarray:
    """A hash of each stretch of bytes. Stretches are in order and don't overlap; values gives each byte's part in a hash."""
    hashes = np.empty(len(begins), np.uint64)
    powers = np.cumprod(np.full(int((ends - begins).max()) if len(begins) else 0, _MULTIPLIER))
    low = 0
    while low < len(begins):
        high = max(low + 1, int(np.searchsorted(begins, begins[low] + SLICE_BYTES)))
        lengths = ends[low:high] - begins[low:high]
        first = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(first, lengths)
        whole = lengths.sum() == ends[high - 1] - begins[low]
        part = data[begins[low] : ends[high - 1]] if whole else data[place + np.repeat(begins[low:high], lengths)]
        hashes[low:high] = np.add.reduceat(values[part] * powers[place], first)
        low = high
    return mix(hashes)


def hashed_words(column: pa.Array) -> Words:
    """Hash every word of every text of the column."""
    data, offsets = utf8_bytes(column)
    starts = word_starts(data, offsets)
    return Words(hash_stretches(data, starts, np.append(starts[1:], len(data))[: len(starts)], _WORD_BYTE), np.searchsorted(starts, offsets))


def ngrams(words: Words, n: int) -> Words:
    """Hashes of all runs of n words within each text, in order; shorter texts have none."""
    count = max(0, len(words.hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = mix(out * _MULTIPLIER + words.hashes[k : k + count]) if k else words.hashes[:count].copy()
    lengths = np.maximum(np.diff(words.first) - n + 1, 0)
    first = np.append(0, np.cumsum(lengths))
    index = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], lengths)
    return Words(out[index], first)


def pieces(batch: pa.RecordBatch, text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of whole rows with about max_bytes of text, so that work on a slice has bounded memory."""
    _, offsets = utf8_bytes(batch.column(text))
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1)
        yield batch.slice(low, high - low)
        low = high
