"""Word work on whole Arrow string columns.

The operators read words out of hundreds of gigabytes of text, so they do it on the raw
UTF-8 bytes of a slice of documents at once instead of one Python string at a time. A
slice holds about one megabyte of text, or one document if that is longer, which bounds
a task's memory by the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Slice(NamedTuple):
    """Consecutive documents: document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def byte_class(members: bytes) -> np.ndarray:
    """A table of 256 booleans that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


WHITE_SPACE = byte_class(b" \t\n\v\f\r")


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of documents; a null text is an empty document."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Slice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true bytes; runs end where a document ends."""
    n = len(member)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    opens = member.copy()
    opens[1:] &= ~member[:-1] | edge[1:n]
    closes = member.copy()
    closes[:-1] &= ~member[1:] | edge[1:n]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ups, downs = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    ups[0] = downs[0] = 1
    return np.multiply.accumulate(ups), np.multiply.accumulate(downs)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; only the usual size is kept."""
    if length <= SLICE_BYTES + 1:
        return _powers(SLICE_BYTES + 1)
    return _powers.__wrapped__(length)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, from one running sum over the data."""
    ups, downs = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * ups[: len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * downs[starts])


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive values; one for each start that has so many."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each of the ranges that ``offsets`` delimit."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
