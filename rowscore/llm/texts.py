"""Flat numpy views of text columns: the bytes, words and lines of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters from tab to carriage return separate words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Texts are worked on in runs of about this many bytes, so that a task's memory
# does not depend on how many rows an Arrow batch holds.
BLOCK_BYTES = 1 << 20


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a run of texts; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray
    distinct: pa.LargeBinaryArray


def as_texts(column: pa.Array) -> Texts:
    """The column's bytes without copying; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The column in runs of whole texts of about ``block_bytes``; a longer text stands alone."""
    whole = as_texts(column)
    at = 0
    while at < len(whole):
        end = max(at + 1, int(np.searchsorted(whole.bounds, whole.bounds[at] + block_bytes, side="right")) - 1)
        bounds = whole.bounds[at : end + 1]
        yield Texts(whole.data[bounds[0] : bounds[-1]], bounds - bounds[0])
        at = end


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
    """Values of the given lengths that follow each other in ``data``."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def codes_of(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Exact integer codes in order of first appearance, and the distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary


def spans(texts: Texts, inside: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of the runs of ``inside``.

    No run crosses from one text into the next; ``cuts`` marks bytes within
    runs that begin another.
    """
    filled = texts.bounds[:-1] < texts.bounds[1:]
    heads, tails = texts.bounds[:-1][filled], texts.bounds[1:][filled] - 1
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[heads] = inside[heads]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[tails] = inside[tails]
    if cuts is not None:
        opens |= cuts
        closes[:-1] |= cuts[1:]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def split_words(texts: Texts) -> Words:
    """Every word of every text, with an exact code per distinct word."""
    inside = ~IS_SPACE[texts.data]
    starts, ends = spans(texts, inside)
    codes, distinct = codes_of(binary_array(texts.data[inside], ends - starts))
    return Words(starts, ends, np.searchsorted(starts, texts.bounds), codes, distinct)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive positions of ``first``; empty ranges give 0."""
    total = np.zeros(len(values) + 1, dtype=np.result_type(values.dtype, np.int64))
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread integers over 64 bits (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
