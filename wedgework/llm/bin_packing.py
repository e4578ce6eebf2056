"""Best-fit-decreasing bin packing on a histogram of item sizes.

Items of the same size are interchangeable, and the best-fit bin for one remains the best fit until no more of them
fit. Each run of items is therefore placed in one step, so the cost scales with the number of distinct sizes and
bins rather than the number of items.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

# (size, item count) pairs, sorted by size in descending order.
Histogram = Sequence[tuple[int, int]]


class Packing(NamedTuple):
    """Run-length encoded bin assignments.

    With items sorted by descending size, the next ``run_lengths[i]`` items are assigned to bin ``run_bins[i]``.
    """

    capacity: int
    n_bins: int
    run_lengths: list[int]
    run_bins: list[int]


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Packing:
    """Assign each item to the bin with the least free space that fits it, opening a new bin if none does.

    Ties are broken by the lowest bin number. An item larger than ``capacity`` gets its own bin.
    """
    open_bins = None
    n_bins = 0
    run_lengths = []
    run_bins = []
    for size, n_items in histogram:
        while n_items:
            if best_bin := _ceiling(open_bins, (size, 0)):
                open_bins = _remove(open_bins, best_bin)
            else:
                best_bin, n_bins = (capacity, n_bins), n_bins + 1
            free_space, bin_no = best_bin
            n_placed = min(n_items, max(free_space // size, 1))
            run_lengths.append(n_placed)
            run_bins.append(bin_no)
            n_items -= n_placed
            if free_space > n_placed * size:
                open_bins = _insert(open_bins, (free_space - n_placed * size, bin_no))
    return Packing(capacity, n_bins, run_lengths, run_bins)


def pack_into_bins(histogram: Histogram, n_bins: int) -> Packing:
    """Balance items across at most ``n_bins`` bins by searching for the smallest feasible best-fit capacity."""
    # Items larger than the average remaining load get their own bins; the average of the rest is a lower bound.
    remaining_size = sum(size * n_items for size, n_items in histogram)
    remaining_bins = n_bins
    for size, n_items in histogram:
        if size * remaining_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * n_items
        remaining_bins = remaining_bins - n_items
    lower_bound = max((remaining_size - 1) // remaining_bins, 0)
    step = 1
    while (
        packing := best_fit_decreasing(histogram, lower_bound + step)
    ).n_bins > n_bins:
        lower_bound, step = lower_bound + step, step * 4
    while packing.capacity - lower_bound > 1:
        candidate = best_fit_decreasing(
            histogram, (lower_bound + packing.capacity) // 2
        )
        if candidate.n_bins <= n_bins:
            packing = candidate
        else:
            lower_bound = candidate.capacity
    return packing


class _Node(NamedTuple):
    """A node in the AVL tree of open bins, keyed by ``(free_space, bin_no)``. ``None`` is the empty tree."""

    left: _Node | None
    key: tuple[int, int]
    right: _Node | None
    height: int


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        outer, inner = right.right, right.left
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, outer),
        )
    return _make_node(left, key, right)


def _ceiling(tree: _Node | None, key: tuple[int, int]) -> tuple[int, int] | None:
    ceiling_key = None
    while tree:
        ceiling_key, tree = (
            (tree.key, tree.left) if tree.key >= key else (ceiling_key, tree.right)
        )
    return ceiling_key


def _insert(tree: _Node | None, key: tuple[int, int]) -> _Node:
    if not tree:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _remove(tree: _Node, key: tuple[int, int]) -> _Node | None:
    if key < tree.key:
        return _rebalance(_remove(tree.left, key), tree.key, tree.right)
    if key > tree.key:
        return _rebalance(tree.left, tree.key, _remove(tree.right, key))
    if not tree.right:
        return tree.left
    successor = _ceiling(tree.right, key)
    return _rebalance(tree.left, successor, _remove(tree.right, successor))
