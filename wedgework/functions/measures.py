"""SQL expression builders for metrics based on degrees and triangle counts."""

from __future__ import annotations


def pair_count(n: str) -> str:
    """Return SQL for ``n`` choose 2. For a vertex degree, this is the number of wedges centered on the vertex."""
    return f"({n} * ({n} - 1) DIV 2)"


def local_clustering(triangles: str = "triangles", degree: str = "degree") -> str:
    """Return SQL for the local clustering coefficient: the fraction of closed wedges, or 0 if there are no wedges."""
    return (
        f"if({degree} < 2, 0D, {triangles} / (double({degree}) * ({degree} - 1) / 2))"
    )


def floored_mean(value: str) -> str:
    """Return a SQL aggregate for the floored mean of non-negative integers, avoiding floating-point rounding."""
    return f"sum({value}) DIV count({value})"
