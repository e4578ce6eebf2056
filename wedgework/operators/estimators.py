"""Triangle count estimators based on edge samples.

* Node colouring (Pagh and Tsourakakis 2012) keeps the edges whose endpoints share one of C colours.
* Edge partitioning splits the edges into C parts and counts triangles within each.
* Edge sampling (Tsourakakis et al. 2009) keeps each edge with probability 1/C.

A triangle survives the first two with probability 1/C^2 and the third with 1/C^3, hence the scale factors.
Sampling is a filter on the scan, applied before any shuffle. All trials run as one job: an edge sampled by
several trials is shuffled once, and each triangle counts towards the trials that keep all of its edges. Colours
and parts are key columns, not Spark partitions, so even a single one uses the whole cluster.

``pairs`` contains ``u < v`` rows and may have duplicates. When ``by`` is set, ``groups`` lists the graphs that
must appear in the output.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.coloring import (
    DEFAULT_PRIME,
    Draw,
    validate_trial_count,
    color,
    same_color,
    same_color_in_any,
)
from wedgework.functions.hashing import DEFAULT_SEED, edge_bucket
from wedgework.functions.measures import floored_mean
from wedgework.operators.edges import tag_partitions
from wedgework.operators.graph import Graph, undirected
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import (
    aggregate,
    explode_parameters,
    single_row_frame,
    sum_by,
)
from wedgework.plans.joins import HotKeys, skew_join, task_count


def color_subgraph_edges(
    pairs: DataFrame, n_colors: int, draw: Draw, prime: int = DEFAULT_PRIME
) -> DataFrame:
    """Return the pairs whose endpoints share a colour, adding it as the ``color`` column."""
    same_color_pairs = pairs.where(
        same_color("u", "v", n_colors=n_colors, draw=draw, prime=prime)
    )
    return same_color_pairs.withColumn("color", color("u", n_colors, draw, prime))


def color_sample(
    pairs: DataFrame, n_colors: int, draws: Sequence[Draw], prime: int = DEFAULT_PRIME
) -> DataFrame:
    """Return the pairs whose endpoints share a colour in at least one trial."""
    return pairs.where(
        same_color_in_any("u", "v", n_colors=n_colors, draws=draws, prime=prime)
    )


def explode_surviving_trials(
    df: DataFrame, n_colors: int, draws: Sequence[Draw], prime: int = DEFAULT_PRIME
) -> DataFrame:
    """Emit each ``u, v, w`` row once for every ``trial`` in which its vertices share a colour."""
    sampled = explode_parameters(df, draws).where(
        same_color("u", "v", "w", n_colors=n_colors, prime=prime)
    )
    return sampled.drop("hash_a", "hash_b")


def edges_in_same_part(n_parts: int, seed: int, trial: int | str = "trial") -> Column:
    """Return whether all three edges of the triangle ``u < v < w`` hash to the same bucket in a trial."""
    uv, uw, vw = (
        edge_bucket(n_parts, seed, trial, *endpoints)
        for endpoints in ("uv", "uw", "vw")
    )
    return (uv == uw) & (uv == vw)


def with_trials(df: DataFrame, trials: Sequence[int]) -> DataFrame:
    """Repeat every row once for each ``trial`` number."""
    return df.selectExpr(
        "*", f"explode(array({', '.join(f'{trial}L' for trial in trials)})) AS trial"
    )


def color_trials(
    pairs: DataFrame,
    n_colors: int,
    draws: Sequence[Draw],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
    prime: int = DEFAULT_PRIME,
) -> DataFrame:
    """Return ``by..., trial, n_edges, sampled, estimate`` with one node-colouring estimate per draw."""
    subgraph = Graph(color_sample(pairs, n_colors, draws, prime), by)
    sampled = explode_surviving_trials(
        subgraph.edges_and_triangles(), n_colors, draws, prime
    )
    return _scale_trials(
        sampled, n_colors**2, by, groups, [draw.trial for draw in draws]
    )


def partition_trials(
    pairs: DataFrame,
    n_parts: int,
    n_trials: int,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return ``by..., trial, n_edges, sampled, estimate`` using a new random edge partitioning per trial."""
    validate_trial_count(n_trials)
    is_sampled = F.expr("v = w") | edges_in_same_part(n_parts, seed)
    sampled = with_trials(
        Graph(pairs, by).edges_and_triangles(), range(n_trials)
    ).where(is_sampled)
    return _scale_trials(sampled, n_parts**2, by, groups, range(n_trials))


def edge_sampling_trials(
    pairs: DataFrame, keep_one_in: int, n_trials: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``trial, n_edges, sampled, estimate`` using an independent edge sample per trial."""
    validate_trial_count(n_trials)
    subgraph = Graph(
        pairs.where(
            reduce(
                or_,
                (
                    edge_bucket(keep_one_in, seed, trial) == 0
                    for trial in range(n_trials)
                ),
            )
        )
    )
    uv, uw, vw = (
        edge_bucket(keep_one_in, seed, "trial", *endpoints) == 0
        for endpoints in ("uv", "uw", "vw")
    )
    sampled = with_trials(subgraph.edges_and_triangles(), range(n_trials)).where(
        uv & (F.expr("v = w") | (uw & vw))
    )
    return _scale_trials(sampled, keep_one_in**3, [], None, range(n_trials))


def expected_trials(
    spark: SparkSession,
    by: Sequence[str],
    groups: DataFrame | None,
    trials: Sequence[int],
) -> DataFrame:
    """Return every ``by..., trial`` combination that must appear in the output.

    A trial with an empty sample still estimates 0; omitting it would bias the mean and median upwards.
    """
    if by and groups is None:
        raise ValueError(
            "estimates per graph need the list of graphs, since a sample may miss one entirely"
        )
    return with_trials(groups if by else single_row_frame(spark), trials)


def _scale_trials(
    counts: DataFrame,
    scale: int,
    by: Sequence[str],
    groups: DataFrame | None,
    trials: Sequence[int],
) -> DataFrame:
    expected = expected_trials(counts.sparkSession, by, groups, trials)
    return sum_by(
        counts.select(*by, "trial", "n_edges", "triangles"), [*by, "trial"], expected
    ).selectExpr(
        *by,
        "trial",
        "n_edges",
        "triangles AS sampled",
        f"triangles * {scale} AS estimate",
    )


def summarize_trials(trials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``estimate`` into ``by..., min_estimate, max_estimate, median_estimate, mean_estimate``.

    The median of an even number of trials is the mean of the middle two; the mean is rounded down.
    """
    return aggregate(
        trials,
        by,
        min_estimate="min(estimate)",
        max_estimate="max(estimate)",
        median_estimate="median(estimate)",
        mean_estimate=floored_mean("estimate"),
    )


def estimate_by_part(pairs: DataFrame, part_col: str, n_parts: int) -> DataFrame:
    """Return ``<part_col>, n_edges, triangles, estimate`` for colours or parts ``0..n_parts-1``, even if empty.

    ``estimate`` is ``n_parts^2`` times the triangle count over all parts, and is the same in every row.
    """
    return _scale_parts(Graph(pairs, [part_col]).tallies(), part_col, n_parts)


def estimate_from_layout(records: DataFrame, part_col: str, n_parts: int) -> DataFrame:
    """Compute ``estimate_by_part`` plus ``n_records`` for raw records that are already assigned to parts.

    The assignment acts as the sample, so it must be independent of the vertices. An edge counts in every part
    that contains it. Records outside parts ``0..n_parts-1`` are ignored.
    """
    records = records.where(f"{part_col} BETWEEN 0 AND {n_parts - 1}")
    counts = records.selectExpr(part_col, "1 AS n_records").unionByName(
        Graph(undirected(records), [part_col]).tallies(), allowMissingColumns=True
    )
    return _scale_parts(counts, part_col, n_parts)


def estimate_from_partitions(records: DataFrame) -> DataFrame:
    """Estimate the triangle count from the existing Spark partitions of raw records.

    Returns ``part_no, u, v, copies, triangles, estimate``, one row per distinct edge in each partition.
    ``triangles`` is the count within the partition, and ``estimate`` scales the total by the square of the number
    of partitions, including empty ones. The partitioning must be independent of the vertices.
    """
    tagged, n_parts = tag_partitions(records.select("src", "dst"))
    # Input partitions can be arbitrarily large, so repartition before deduplicating.
    shuffled = undirected(tagged).repartition(
        task_count(records.sparkSession, tagged.count()), "u", "v", "part_no"
    )
    edges = store(aggregate(shuffled, ["u", "v", "part_no"], copies="count(1)")).frame
    estimates = store(estimate_by_part(edges, "part_no", n_parts))
    joined = skew_join(
        edges,
        estimates,
        ["part_no"],
        hot=HotKeys(estimates.frame, ["part_no"], "n_edges"),
    )
    return joined.select("part_no", "u", "v", "copies", "triangles", "estimate")


def _scale_parts(counts: DataFrame, part_col: str, n_parts: int) -> DataFrame:
    part_type = counts.schema[part_col].dataType.simpleString()
    parts = counts.sparkSession.range(n_parts, numPartitions=1).selectExpr(
        f"cast(id AS {part_type}) AS {part_col}"
    )
    # Combine the partial sums (one row per part per task) in a single task to avoid an extra shuffle for the window.
    totals = sum_by(counts, [part_col], parts).coalesce(1)
    return totals.selectExpr("*", f"sum(triangles) OVER () * {n_parts**2} AS estimate")
