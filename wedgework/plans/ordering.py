"""Global row numbering without moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate
from wedgework.plans.joins import skew_join


def add_row_numbers_by_chunk(
    df: DataFrame, chunk_cols: Sequence[str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add 0-based row numbers, ordered by ``chunk_cols`` and then by the existing row order within each chunk.

    Each chunk must be contiguous within one partition, such as a file split. Only one row per chunk goes through
    the window that converts chunk sizes into offsets. With ``by``, numbering restarts for each group.
    """
    chunk_cols = [*by, *chunk_cols]
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    indexed_df = store(
        df.selectExpr("*", "monotonically_increasing_id() AS _serial")
    ).frame
    chunk_sizes = aggregate(
        indexed_df, chunk_cols, _first="min(_serial)", _size="count(1)"
    )
    preceding_rows = (
        f"sum(_size) OVER ({partition_clause} ORDER BY {', '.join(chunk_cols)}) - _size"
    )
    offsets = store(
        chunk_sizes.selectExpr(*chunk_cols, f"{preceding_rows} - _first AS _offset")
    )
    return skew_join(indexed_df, offsets, chunk_cols).selectExpr(
        *df.columns, f"_serial + _offset AS {name}"
    )


def add_row_numbers_sorted(
    df: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add 0-based row numbers in ascending order of ``order_by``, using a range-partitioned sort."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged_df = sorted_df.selectExpr("*", "spark_partition_id() AS _range")
    return add_row_numbers_by_chunk(tagged_df, ["_range"], name).drop("_range")


def top_ranked(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a 1-based ``rank_no`` first. Tasks emit only their top ``n``."""
    rank = (
        F.row_number().over(Window.orderBy(*order_by)).cast("bigint").alias("rank_no")
    )
    return df.orderBy(*order_by).limit(n).select(rank, "*")
