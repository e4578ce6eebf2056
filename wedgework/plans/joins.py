"""Joins that handle skewed keys by broadcasting or salting."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.plans.checkpoints import Sized, store
from wedgework.plans.groups import aggregate

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000
ROWS_PER_SALT = 5_000
SAMPLE_ONE_IN = 100
# With this many hot keys per shuffle partition, any lower-ranked key holds at most a quarter of an average partition.
HOT_KEYS_PER_PARTITION = 4
# A hash join cannot spill, so it is used only while a partition of the table stays below this size.
HASH_JOIN_PARTITION_BYTES = 64 << 20
# Number of 64-bit words in the prefilter bitmap, stored one per row.
SIEVE_WORDS = 1 << 19


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a task count for rows that fan out downstream: all cores given enough rows, and more for large inputs.

    Adaptive execution would size partitions by the bytes before the fan-out, leaving most cores idle.
    """
    target_tasks = max(
        spark.sparkContext.defaultParallelism, n_rows // MAX_ROWS_PER_TASK + 1
    )
    return min(target_tasks, n_rows // MIN_ROWS_PER_TASK + 1)


def fits_broadcast(table: Sized) -> bool:
    """Whether the table is bounded, or its size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = table.frame.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return table.bounded or table.n_bytes <= int(number) * 1024 ** (
        "",
        "k",
        "m",
        "g",
        "t",
        "p",
    ).index(unit)


class HotKeys:
    """The most frequent keys of a table and the number of salts for each. Computed lazily and cached.

    ``weight`` is a SQL expression for the number of joined rows that each row of ``frame`` represents. Without it,
    ``frame`` holds those rows themselves, and the counts are estimated from a sample.
    """

    def __init__(
        self, frame: DataFrame, keys: Sequence[str], weight: str | None = None
    ):
        self._frame = frame
        self._keys = list(keys)
        self._weight = weight

    @cached_property
    def sizes(self) -> Sized:
        """``keys..., n_rows`` per hot key. Bounded by the number of shuffle partitions, so safe to broadcast."""
        frame = (
            self._frame
            if self._weight
            else self._frame.sample(1 / SAMPLE_ONE_IN, seed=0)
        )
        counts = aggregate(
            frame, self._keys, n_rows=f"sum({self._weight or SAMPLE_ONE_IN})"
        )
        top_keys = (
            counts.where(f"n_rows > {ROWS_PER_SALT}")
            .orderBy(F.desc("n_rows"))
            .limit(self._most())
        )
        return store(top_keys, largest="nvl(max(n_rows), 0)")

    def salt_counts(self) -> DataFrame:
        """Return ``keys..., _n_salts``, the number of salts to use for each hot key."""
        n_salts = f"least(ceil(n_rows / {ROWS_PER_SALT}), {self._most()}) AS _n_salts"
        return self.sizes.frame.selectExpr(*self._keys, n_salts)

    def _most(self) -> int:
        return HOT_KEYS_PER_PARTITION * shuffle_partitions(self._frame.sparkSession)


def join_by_size(
    df: DataFrame, table: Sized, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys that are known not to be skewed, choosing the join strategy from the size of ``table``."""
    if fits_broadcast(table):
        strategy = "broadcast"
    elif table.n_bytes <= HASH_JOIN_PARTITION_BYTES * shuffle_partitions(
        df.sparkSession
    ):
        strategy = "shuffle_hash"
    else:
        strategy = "merge"
    return df.join(table.frame.hint(strategy), list(on), how)


def skew_join(
    df: DataFrame,
    table: Sized,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to a lookup ``table`` with few rows per key.

    The table is broadcast if its measured size is small enough. Otherwise both sides are shuffled: the rows of each
    hot key are salted, and the table's rows for that key are replicated for every salt. The salt is a hash of the
    row and its partition id, so duplicates from different partitions are spread too and retries are deterministic.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` to skip the scan of
    ``df`` that detects hot keys.
    """
    return skew_join_with_salt(df, table, on, how, hot).drop("_salt")


def skew_join_with_salt(
    df: DataFrame,
    table: Sized,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like ``skew_join``, but keep the ``_salt`` column, if any. Grouping by it and ``on`` reuses the shuffle."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    on, hot = list(on), hot or HotKeys(df, on)
    if fits_broadcast(table) or not hot.sizes.n_rows:
        return join_by_size(df, table, on, how)

    salt_counts = F.broadcast(hot.salt_counts().toDF(*on, "_n_salts"))
    row_hash = f"xxhash64(spark_partition_id(), {', '.join(df.columns)})"
    salted_df = df.join(salt_counts, on, "left").selectExpr(
        *df.columns, f"if(_n_salts IS NULL, 0L, pmod({row_hash}, _n_salts)) AS _salt"
    )
    replicated_df = table.frame.join(salt_counts, on, "left").selectExpr(
        *table.frame.columns, "explode(sequence(0L, nvl(_n_salts, 1L) - 1)) AS _salt"
    )
    return join_by_size(salted_df, table.with_frame(replicated_df), [*on, "_salt"], how)


def skew_join_each(
    df: DataFrame,
    table: Sized,
    ends: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each endpoint column in ``ends`` to a table ``by..., id, values...``, adding ``<endpoint>_<value>``."""
    key, *value_cols = table.frame.columns[len(by) :]
    hot = hot or HotKeys(
        df.selectExpr(*by, f"explode(array({', '.join(ends)})) AS {key}"), [*by, key]
    )
    for endpoint in ends:
        renamed = table.select(
            *by,
            f"{key} AS {endpoint}",
            *(f"{col} AS {endpoint}_{col}" for col in value_cols),
        )
        df = skew_join(df, renamed, [*by, endpoint], how, hot)
    return df


def filter_by_endpoints(
    df: DataFrame,
    ids: Sized,
    ends: Sequence[str],
    hot: HotKeys | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep the rows where any column in ``ends`` matches ``ids``, which must hold distinct ``by..., id`` rows."""
    flagged_df = skew_join_each(
        df, ids.select("*", "true AS found"), ends, "left", hot, by
    )
    return flagged_df.where(
        " OR ".join(f"{endpoint}_found" for endpoint in ends)
    ).select(*df.columns)


def prefilter_by_endpoints(
    df: DataFrame, ids: DataFrame, ends: Sequence[str]
) -> DataFrame:
    """Keep all rows where any column in ``ends`` matches the integer column of ``ids``, plus some false positives.

    ``df`` is not shuffled. The ids go into a bitmap (a single-hash Bloom filter) that is bounded, so safe to broadcast.
    """
    word = f"pmod(shiftright(xxhash64(bigint({{}})), 6), {SIEVE_WORDS})"
    bit = "int(xxhash64(bigint({})) & 63)"
    (key,) = ids.columns
    bit_positions = ids.selectExpr(
        f"{word.format(key)} AS word", f"{bit.format(key)} AS bit"
    )
    bitmap = aggregate(bit_positions, ["word"], bits="bit_or(shiftleft(1L, bit))")
    joined = df
    for col in ends:
        words = F.broadcast(bitmap.toDF(f"{col}_word", f"{col}_bits"))
        joined = joined.join(words, F.expr(f"{col}_word = {word.format(col)}"), "left")
    return joined.where(
        " OR ".join(f"getbit({col}_bits, {bit.format(col)}) = 1" for col in ends)
    ).select(*df.columns)
