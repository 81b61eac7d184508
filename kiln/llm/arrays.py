"""Vectorised text handling over Arrow columns.

Operators that look at every word of every text work on the UTF-8 bytes of a
whole batch at once instead of one Python string per word.  ``slices`` bounds
how many bytes are in hand at a time, so memory does not depend on how many
long texts a batch happens to hold; a text is never cut.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words that ASCII white space separates.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of lower-cased words made of digits, a-z and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True


class Words(NamedTuple):
    """The words of a batch: ``values`` in order, and ``rows[i]:rows[i + 1]`` those of text i."""

    values: pa.Array
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``, or one longer text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def byte_strings(values: pa.Array) -> list[bytes]:
    """The values of a binary array; much faster than ``to_pylist`` for many short ones."""
    data, offsets = text_bytes(values)
    raw, bounds = data.tobytes(), offsets.tolist()
    return [raw[start:end] for start, end in itertools.pairwise(bounds)]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; no run crosses from one text into the next."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow binary array of values that lie end to end in ``data``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    )


def split_words(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> Words:
    """Words are the longest runs of bytes that ``keep`` (a table of 256) marks."""
    inside = keep[data]
    starts, ends = runs(inside, offsets)
    return Words(binary_array(data[inside], ends - starts), np.searchsorted(starts, offsets), starts, ends)


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A code for each word, and the distinct words in the order of their codes."""
    if not len(words):
        return np.empty(0, np.int64), getattr(words, "dictionary", words)
    encoded = words if isinstance(words, pa.DictionaryArray) else words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values[rows[i]:rows[i + 1]]`` for each i; empty ranges give 0."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[rows[1:]] - total[rows[:-1]]
