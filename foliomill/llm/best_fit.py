"""Best-fit decreasing bin packing over a histogram of item lengths.

Items of equal length are interchangeable, as are windows with equal free space. Processing both in bulk
makes the running time and plan size depend only on the window capacity, not on the number of items.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class FreeSpaceTree:
    """Segment tree that indexes open windows by free space for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._windows: dict[int, list[range]] = {}

    def add(self, free_space: int, windows: range) -> None:
        if free_space and windows:
            self._windows.setdefault(free_space, []).append(windows)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting window range for ``length`` as ``(free_space, windows)``, or return None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        windows = self._windows[free_space].pop()
        self._update(free_space)
        return free_space, windows

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._windows[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


class PackingPlan(NamedTuple):
    """Run-length encoded assignment of items to windows. Items are ranked by descending length.

    Each run starts at ``first_rank`` and assigns items of the same ``length`` to consecutive windows from
    ``first_window``. Each window receives ``per_window`` items, starting at ``offset``.
    """

    first_rank: np.ndarray
    length: np.ndarray
    first_window: np.ndarray
    per_window: np.ndarray
    offset: np.ndarray

    def place(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and offset assigned to each item rank."""
        run = np.searchsorted(self.first_rank, ranks, "right") - 1
        window, slot = np.divmod(ranks - self.first_rank[run], self.per_window[run])
        return (
            self.first_window[run] + window,
            self.offset[run] + slot * self.length[run],
        )


def plan_best_fit(length_counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Assign each item, longest first, to the best-fitting open window, opening a new one if none fits."""
    tree = FreeSpaceTree(capacity)
    runs = []
    rank = 0
    num_windows = 0
    for length in sorted(length_counts, reverse=True):
        remaining = length_counts[length]
        while remaining:
            best_fit = tree.take_tightest(length)
            free_space, windows = best_fit or (
                capacity,
                range(num_windows, num_windows + remaining),
            )
            # A window that just received an item remains the best fit for as long as another one fits.
            per_window = min(free_space // length, remaining)
            used_windows = windows[: remaining // per_window]
            runs.append(
                (rank, length, used_windows.start, per_window, capacity - free_space)
            )
            tree.add(free_space - per_window * length, used_windows)
            if best_fit:
                tree.add(free_space, windows[len(used_windows) :])
            else:
                num_windows = used_windows.stop
            rank += per_window * len(used_windows)
            remaining -= per_window * len(used_windows)
    return PackingPlan(
        *np.array(runs, np.int64).reshape(-1, len(PackingPlan._fields)).T
    )
