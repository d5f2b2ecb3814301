"""The cutting-stock problem by column generation: few bins for many pieces of few sizes."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of one bin, by dynamic programming over its capacity."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(sizes, room, "right"))
        value[room] = value[room - 1]
        if fits:
            gains = prices[:fits] + value[room - sizes[:fits]]
            pick = int(np.argmax(gains))
            if gains[pick] > value[room] + _TOLERANCE:
                value[room], last[room] = gains[pick], pick
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return value[capacity], pattern


def solve(sizes: np.ndarray, demand: np.ndarray, capacity: int, slack: float = 0.002) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each size) and how often to use each, covering the demand exactly.

    ``sizes`` ascend and are at most ``capacity``. The linear program starts from bins of
    one size each; the dual prices of its basis price new patterns until the best is worth at
    most ``1 + slack`` bins, when the program is within that factor of its optimum (or until
    degenerate steps use up the allowance, at the cost of a little padding). The
    fractional solution is rounded down, and the few pieces left over fill bins largest first.
    """
    count = len(sizes)
    if not count:
        return []
    basis = np.diag(capacity // sizes).astype(np.float64)
    inverse = np.diag(1.0 / np.diag(basis))
    amount = inverse @ demand
    for _ in range(100 * count):
        worth, pattern = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if worth <= 1 + slack:
            break
        direction = inverse @ pattern
        up = direction > _TOLERANCE
        ratios = np.where(up, np.maximum(amount, 0) / np.where(up, direction, 1), np.inf)
        leave = int(np.argmin(ratios))
        amount = amount - ratios[leave] * direction
        amount[leave] = ratios[leave]
        basis[:, leave] = pattern
        pivot = inverse[leave] / direction[leave]
        inverse -= np.outer(direction, pivot)
        inverse[leave] = pivot
    left, plan = demand.astype(np.int64).copy(), []
    for k in np.argsort(-amount):
        pattern = basis[:, k].astype(np.int64)
        used = pattern > 0
        times = int(min(max(0, np.floor(amount[k] + 1e-6)), np.min(left[used] // pattern[used])))
        if times:
            plan.append((pattern, times))
            left -= times * pattern
    while left.any():
        pattern, room = np.zeros(count, np.int64), capacity
        for k in range(count - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        used = pattern > 0
        times = int(np.min(left[used] // pattern[used]))
        plan.append((pattern, times))
        left -= times * pattern
    return plan
