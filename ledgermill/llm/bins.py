"""Best-fit-decreasing bin packing for a bounded list of items within a single task."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

# (remaining capacity, bin index). The remaining capacity is negative if the bin has overflowed.
Bin = tuple[int, int]


def best_fit_decreasing(
    sizes: Sequence[int], capacity: int, max_bins: int | None = None
) -> list[int]:
    """Return each item's bin index, placing items largest first in the fullest bin that fits.

    An item that fits no open bin starts a new one, even if it exceeds the capacity. Once `max_bins`
    are open, it overflows the least-loaded bin instead. Equal-sized items keep their input order.
    """
    bins = _BinTree()
    num_bins = 0
    assignments = [0] * len(sizes)
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        best_bin = bins.take_tightest(sizes[index])
        if best_bin is None and num_bins == max_bins:
            best_bin = bins.take_tightest(bins.most_room())
        elif best_bin is None:
            best_bin = (capacity, num_bins)
            num_bins = num_bins + 1
        remaining_capacity, assignments[index] = best_bin
        bins.add((remaining_capacity - sizes[index], assignments[index]))
    return assignments


def balanced_capacity(sizes: Sequence[int], num_bins: int) -> int:
    """Return the capacity that fills the bins evenly after each oversized item gets its own bin."""
    remaining_size = sum(sizes)
    for size in sorted(sizes, reverse=True):
        if size * num_bins <= remaining_size:
            break
        remaining_size = remaining_size - size
        num_bins = num_bins - 1
    return remaining_size // num_bins


@dataclass
class _Node:
    bin: Bin
    priority: float
    left: _Node | None = None
    right: _Node | None = None


class _BinTree:
    """A treap (a search tree balanced by random priorities) of bins keyed by remaining capacity."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._priorities = random.Random(0)

    def add(self, entry: Bin) -> None:
        left, right = _split(self._root, entry)
        self._root = _merge(
            _merge(left, _Node(entry, self._priorities.random())), right
        )

    def take_tightest(self, size: int) -> Bin | None:
        """Pop the fullest bin that still fits `size`, if any, breaking ties by lowest index."""
        node, best = self._root, None
        while node:
            node, best = (
                (node.left, node.bin) if node.bin[0] >= size else (node.right, best)
            )
        if best is not None:
            left, right = _split(self._root, best)
            self._root = _merge(left, _split(right, (best[0], best[1] + 1))[1])
        return best

    def most_room(self) -> int:
        node = self._root
        while node.right:
            node = node.right
        return node.bin[0]


def _split(node: _Node | None, key: Bin) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.bin < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right
