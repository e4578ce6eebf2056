"""SQL expression builders for adjacency list operations."""

from __future__ import annotations


def slice_after(array: str, index: str) -> str:
    """Return SQL for the elements of ``array`` after the zero-based ``index``."""
    return f"slice({array}, {index} + 2, size({array}))"


def intersect_arrays(left: str, right: str) -> str:
    """Return SQL for the intersection of two arrays, which is empty if ``right`` is null.

    The shorter array is passed second because Spark builds its hash set from that argument.
    """
    return f"""CASE
        WHEN {right} IS NULL OR size({left}) = 0 THEN array()
        WHEN size({left}) < size({right}) THEN array_intersect({right}, {left})
        ELSE array_intersect({left}, {right})
    END"""
