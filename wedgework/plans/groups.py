"""Helpers for aggregating rows and exploding them over parameter lists."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def aggregate(frame: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Run a ``GROUP BY`` with named SQL aggregates. An empty ``by`` returns exactly one row."""
    return frame.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def sum_by(
    frame: DataFrame, by: Sequence[str], keys_df: DataFrame | None = None
) -> DataFrame:
    """Sum all non-key columns, grouped on ``by``. Each key in ``keys_df`` gets a row, zero-filled if it has no data."""
    sums = {name: f"nvl(sum({name}), 0)" for name in frame.columns if name not in by}
    if keys_df is not None:
        frame = frame.unionByName(keys_df, allowMissingColumns=True)
    return aggregate(frame, by, **sums)


def single_row_frame(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        single_row_frame(spark)
        .selectExpr(f"inline(cast(NULL AS array<struct<{schema}>>))")
        .limit(0)
    )


def explode_parameters(frame: DataFrame, parameters: Sequence[NamedTuple]) -> DataFrame:
    """Repeat every row once per tuple of integer ``parameters``, whose fields become columns.

    The list is embedded in the plan as a literal, which avoids both a join and a shuffle.
    """
    if not parameters:
        raise ValueError("at least one set of parameters is needed")
    structs = (
        ", ".join(f"'{name}', {int(value)}L" for name, value in row._asdict().items())
        for row in parameters
    )
    return frame.selectExpr(
        "*", f"inline(array({', '.join(f'named_struct({s})' for s in structs)}))"
    )
