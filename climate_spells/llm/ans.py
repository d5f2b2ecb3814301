"""Static range asymmetric numeral system (rANS) over token ids.

One frequency table, scaled to a power of two, is shared by all blocks. A block spreads
its ids over interleaved lanes, each with a coder state of its own, so a whole step of
lanes is coded at once. Checkpoints hold the states and the place in the stream after
every so many steps: decoding can start at any of them, in parallel.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

SCALE_BITS = 20
LANES = 1024
CHECKPOINT_STEPS = 256

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)


class Table(NamedTuple):
    """Scaled frequencies by id, the sum of those before each id, and the id of each slot."""

    frequency: np.ndarray
    before: np.ndarray
    slots: np.ndarray


def build_table(ids: np.ndarray, counts: np.ndarray) -> Table:
    """Scale the counts of the ids that occur to ``2 ** SCALE_BITS`` slots, one at least for each."""
    total = 1 << SCALE_BITS
    if len(ids) > total // 2:
        raise ValueError(f"{len(ids)} different ids do not fit a table of {total} slots")
    if not len(ids):
        return Table(np.zeros(1, np.uint64), np.zeros(1, np.uint64), np.zeros(total, np.uint32))
    share = counts.astype(np.float64) / counts.sum()
    scaled = 1 + np.floor(share * (total - len(ids))).astype(np.int64)
    scaled[np.argmax(scaled)] += total - scaled.sum()
    frequency = np.zeros(int(ids.max()) + 1, np.uint64)
    frequency[ids] = scaled
    before = np.cumsum(frequency) - frequency
    return Table(frequency, before, np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64)))


def encode(ids: np.ndarray, table: Table, lanes: int = LANES, every: int = CHECKPOINT_STEPS) -> bytes:
    """One block: a header, the checkpoints and the stream, led by a CRC-32 of the rest."""
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, _LOW, np.uint64)
    frequency, before = table.frequency[ids], table.before[ids]
    words, states = [], []
    for step in range(steps - 1, -1, -1):
        f, start = frequency[step * lanes : (step + 1) * lanes], before[step * lanes : (step + 1) * lanes]
        x = state[: len(f)]
        full = x >= (f << np.uint64(63 - SCALE_BITS))
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        quotient, rest = np.divmod(x, f)
        state[: len(f)] = (quotient << _SCALE) + rest + start
        if step % every == 0:
            states.append(state.astype("<u8").tobytes())
    words.reverse()
    sizes = np.array([len(x) for x in words], np.int64)
    places = (np.cumsum(sizes) - sizes)[::every].astype("<i8")
    head = np.array([len(ids), lanes, every], "<i8").tobytes()
    body = head + places.tobytes() + b"".join(reversed(states)) + b"".join(x.tobytes() for x in words)
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode(block: bytes, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a block from checkpoint ``first`` up to checkpoint ``last``, by default all."""
    if zlib.crc32(memoryview(block)[4:]) != int.from_bytes(block[:4], "little"):
        raise ValueError("a block of token ids is damaged")
    count, lanes, every = np.frombuffer(block, "<i8", 3, 4).tolist()
    steps = -(-count // lanes)
    checkpoints = -(-steps // every)
    if first >= checkpoints:
        return np.zeros(0, np.uint32)
    places = np.frombuffer(block, "<i8", checkpoints, 28)
    states_at = 28 + 8 * checkpoints
    state = np.frombuffer(block, "<u8", lanes, states_at + 8 * lanes * first).astype(np.uint64)
    words = np.frombuffer(block, "<u4", -1, states_at + 8 * lanes * checkpoints)
    at, mask, out = int(places[first]), np.uint64((1 << SCALE_BITS) - 1), []
    for step in range(first * every, min(steps, (last or checkpoints) * every)):
        x = state[: min(lanes, count - step * lanes)]
        slot = x & mask
        ids = table.slots[slot]
        x = table.frequency[ids] * (x >> _SCALE) + slot - table.before[ids]
        low = x < _LOW
        need = int(np.count_nonzero(low))
        x[low] = (x[low] << _WORD) | words[at : at + need]
        at += need
        state[: len(x)] = x
        out.append(ids)
    return np.concatenate(out)
