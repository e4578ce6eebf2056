"""Deterministic pseudorandom values, computed by hashing a seed with row values.

Unlike ``rand``, the results are stable across task retries, input order and duplicate edges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_key(seed: int, *exprs: str) -> Column:
    """Hash the SQL expressions ``exprs`` to a uniform 64-bit integer, usable as a random sort key."""
    return F.expr(_hash_sql(seed, exprs))


def random_below(upper_bound: int | str, seed: int, *exprs: str) -> Column:
    """Hash the SQL expressions ``exprs`` to a uniform integer in ``[0, upper_bound)``."""
    return F.expr(f"pmod({_hash_sql(seed, exprs)}, {upper_bound})")


def edge_bucket(
    n_buckets: int | str, seed: int, trial: int | str = 0, u: str = "u", v: str = "v"
) -> Column:
    """Assign edge ``u < v`` to a hash bucket for a trial, independently of other edges and trials."""
    if isinstance(n_buckets, int) and n_buckets < 1:
        raise ValueError(f"the number of buckets must be at least 1, not {n_buckets}")
    return random_below(n_buckets, seed, f"bigint({trial})", u, v)


def _hash_sql(seed: int, exprs: tuple[str, ...]) -> str:
    return f"xxhash64({int(seed)}L, {', '.join(exprs)})"
