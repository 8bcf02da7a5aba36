"""Patterns for filling sequences, by column generation.

Pieces of text come in size classes.  A pattern says how many pieces of each
class share a sequence.  A linear program finds how often to use each pattern
so that all pieces are placed in the fewest sequences; its patterns are not
listed but priced: a knapsack over the dual values of the classes finds the
pattern that would help most, until none does.
"""

from __future__ import annotations

import numpy as np

MAX_PIVOTS = 5000


def best_pattern(value: np.ndarray, size: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes within ``capacity``."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(size, room, side="right")
        best[room] = best[room - 1]
        if fits:
            total = best[room - size[:fits]] + value[:fits]
            top = int(total.argmax())
            if total[top] > best[room] + 1e-12:
                best[room], taken[room] = total[top], top
    pattern, room = np.zeros(len(size), np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= size[taken[room]]
    return float(best[capacity]), pattern


def fractional_patterns(demand: np.ndarray, size: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often the linear program uses each."""
    patterns = np.diag(capacity // size)
    inverse = np.diag(1 / np.diag(patterns))
    use = demand * np.diag(inverse)
    for _ in range(MAX_PIVOTS):
        value, pattern = best_pattern(inverse.sum(axis=0), size, capacity)
        if value <= 1 + 1e-7:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        use = np.maximum(use - ratio[out] * change, 0)
        use[out] = ratio[out]
        patterns[out] = pattern
        inverse[out] /= change[out]
        others = np.arange(len(size)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    return patterns, use


def cutting_plan(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(times, {class size: pieces})`` patterns that place every piece of
    ``demand`` exactly once in sequences of ``capacity``.

    The program's patterns are used a whole number of times, rounded down;
    the few pieces left are placed largest first into the fullest sequence
    that has room.
    """
    size = np.array(sorted(s for s, n in demand.items() if n), np.int64)
    if not len(size):
        return []
    left = np.array([demand[s] for s in size.tolist()], np.int64)
    patterns, use = fractional_patterns(left.astype(float), size, capacity)
    plan = []
    for pattern, times in zip(patterns, np.floor(use + 1e-6).astype(np.int64)):
        used = pattern > 0
        times = min(int(times), int((left[used] // pattern[used]).min()))
        if times:
            left -= times * pattern
            plan.append((times, {int(s): int(n) for s, n in zip(size, pattern) if n}))
    rooms: list[int] = []
    rest: list[dict[int, int]] = []
    for s, n in zip(size[::-1].tolist(), left[::-1].tolist()):
        for _ in range(n):
            at = min((i for i, room in enumerate(rooms) if room >= s), key=rooms.__getitem__, default=None)
            if at is None:
                at = len(rooms)
                rooms.append(capacity)
                rest.append({})
            rooms[at] -= s
            rest[at][s] = rest[at].get(s, 0) + 1
    return plan + [(1, pieces) for pieces in rest]
