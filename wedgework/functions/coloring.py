"""Vertex coloring with the hash function ``((a * x + b) mod p) mod C`` and seeded coefficients."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wedgework.functions.hashing import DEFAULT_SEED

# Default and maximum modulus p of the color hash. The maximum keeps a * (x mod p) + b safely within 64 bits.
DEFAULT_PRIME = 8191
MAX_PRIME = 2_147_483_647


class Draw(NamedTuple):
    """Hash coefficients used to color the vertices in one trial."""

    trial: int
    hash_a: int
    hash_b: int


@cache
def check_colors(n_colors: int, prime: int = DEFAULT_PRIME) -> None:
    """Raise ``ValueError`` unless ``prime`` is a prime up to ``MAX_PRIME`` and ``n_colors`` is in ``[1, prime]``."""
    if not 2 <= prime <= MAX_PRIME or any(
        prime % d == 0 for d in range(2, math.isqrt(prime) + 1)
    ):
        raise ValueError(f"the modulus must be a prime up to {MAX_PRIME}, not {prime}")
    if not 1 <= n_colors <= prime:
        raise ValueError(
            f"the number of colours must be from 1 to {prime}, not {n_colors}"
        )


def validate_trial_count(n_trials: int) -> None:
    """Raise ``ValueError`` if ``n_trials`` is less than 1."""
    if n_trials < 1:
        raise ValueError(f"the number of trials must be at least 1, not {n_trials}")


def seeded_draws(
    n_trials: int, seed: int = DEFAULT_SEED, prime: int = DEFAULT_PRIME
) -> list[Draw]:
    """Generate hash coefficients for trials ``0..n_trials-1``, with ``a`` in ``[1, p)`` and ``b`` in ``[0, p)``.

    Coefficients are derived from MD5, so a seed produces the same colorings across machines and versions.
    """
    validate_trial_count(n_trials)

    def stable_hash(name: str, trial: int) -> int:
        digest = hashlib.md5(
            f"{name}:{seed}:{trial}".encode(), usedforsecurity=False
        ).hexdigest()
        return int(digest[:15], 16)

    return [
        Draw(t, 1 + stable_hash("a", t) % (prime - 1), stable_hash("b", t) % prime)
        for t in range(n_trials)
    ]


def color(
    vertex_col: str,
    n_colors: int | str,
    draw: Draw | None = None,
    prime: int = DEFAULT_PRIME,
) -> Column:
    """Return the color of the vertex in ``vertex_col``. Supports the full range of 64-bit IDs.

    ``n_colors`` is an integer or a column name. If ``draw`` is omitted, the coefficients are read from the columns
    ``hash_a`` and ``hash_b``. The ID is reduced modulo ``prime`` before multiplying to avoid overflow.
    """
    return F.expr(
        _color_sql(vertex_col, n_colors, *_get_hash_coefficients(draw), prime)
    )


def same_color(
    *vertex_cols: str,
    n_colors: int | str,
    draw: Draw | None = None,
    prime: int = DEFAULT_PRIME,
) -> Column:
    """Return whether all vertices in ``vertex_cols`` have the same color."""
    return F.expr(
        _same_color_sql(vertex_cols, n_colors, *_get_hash_coefficients(draw), prime)
    )


def same_color_in_any(
    *vertex_cols: str, n_colors: int, draws: Sequence[Draw], prime: int = DEFAULT_PRIME
) -> Column:
    """Return whether the vertices have the same color under at least one of the ``draws``."""
    validate_trial_count(len(draws))
    return F.expr(
        " OR ".join(
            _same_color_sql(vertex_cols, n_colors, *_get_hash_coefficients(d), prime)
            for d in draws
        )
    )


def same_color_in_array(*vertex_cols: str, colorings: str) -> Column:
    """Return whether the vertices have the same color under at least one of the ``colorings``.

    ``colorings`` names an array column of structs with the fields ``n_colors, hash_a, hash_b``.
    """
    predicate = _same_color_sql(
        vertex_cols, "c.n_colors", "c.hash_a", "c.hash_b", DEFAULT_PRIME
    )
    return F.expr(f"exists({colorings}, c -> {predicate})")


def _get_hash_coefficients(draw: Draw | None) -> tuple[int | str, int | str]:
    return (draw.hash_a, draw.hash_b) if draw else ("hash_a", "hash_b")


def _same_color_sql(vertex_cols: Sequence[str], *coloring_args: int | str) -> str:
    first_color, *other_colors = (
        _color_sql(vertex_col, *coloring_args) for vertex_col in vertex_cols
    )
    return " AND ".join(
        f"{first_color} = {other_color}" for other_color in other_colors
    )


def _color_sql(
    vertex_col: str, n_colors: int | str, a: int | str, b: int | str, prime: int
) -> str:
    if isinstance(n_colors, int):
        check_colors(n_colors, prime)
    return f"pmod({a} * pmod({vertex_col}, {prime}L) + {b}, {prime}L) % {n_colors}"
