"""Splitting Arrow batches of texts into words without a Python call per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SAME = np.arange(256, dtype=np.uint8)

#: ASCII white space separates words.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII character but letters and digits separates words.
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[0x80:] = False
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


class Words(NamedTuple):
    """Words of a batch of texts: word ``i`` of text ``d`` is ``values[bounds[d] + i]``."""

    values: pa.StringArray
    bounds: np.ndarray
    #: Byte offsets of each word's first byte and of the byte after its last, in its own text.
    first: np.ndarray
    last: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20,
           most_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + most_rows, int(np.searchsorted(ends, before + size, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts, and where each text starts in them (nulls are empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, cut: np.ndarray | None = None) -> Words:
    """Split texts at separator bytes; ``cut`` marks bytes that start a new word as well."""
    inside = ~separators[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    if cut is not None:
        start |= cut & inside
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[heads] = inside[heads]
    first = np.flatnonzero(start)
    packed = data[inside]
    before = np.cumsum(inside, dtype=np.int32)[first] - 1
    ends = np.append(before, len(packed)).astype(np.int32)
    values = pa.StringArray.from_buffers(len(first), pa.py_buffer(ends.tobytes()), pa.py_buffer(packed.tobytes()))
    bounds = np.searchsorted(first, offsets)
    base = np.repeat(offsets[:-1], np.diff(bounds))
    return Words(values, bounds, first - base, first - base + np.diff(ends))


def coded(words: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Each word's position in the list of distinct words, and that list."""
    if not len(words):
        return np.zeros(0, np.int32), words
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary


def ragged(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` for every ``i``, end to end."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
