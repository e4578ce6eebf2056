"""Parameter sweeps for tuning the triangle estimators and comparing them with the exact count."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.coloring import (
    DEFAULT_PRIME,
    Draw,
    check_colors,
    validate_trial_count,
    same_color,
    seeded_draws,
)
from wedgework.functions.hashing import DEFAULT_SEED
from wedgework.functions.measures import pair_count
from wedgework.operators.clustering import triangles_per_edge
from wedgework.operators.estimators import (
    color_trials,
    expected_trials,
    edges_in_same_part,
    partition_trials,
    summarize_trials,
)
from wedgework.operators.graph import Graph, single_graph
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import (
    aggregate,
    explode_parameters,
    single_row_frame,
    sum_by,
)

# Method names used in reports, and the default sweep settings as (n_colors, n_trials).
NODE_COLORS = "NodeColors"
SPARK_PARTITIONS = "SparkPartitions"
SWEEP_SETTINGS = ((1, 1), (2, 5), (4, 5), (8, 5))
HALVINGS_PER_PASS = 3

Settings = Sequence[tuple[int, int]]
# Maps ``pairs, n_colors, n_trials, seed`` to one ``estimate`` row per trial. A missing trial counts as an estimate of 0.
Estimator = Callable[[DataFrame, int, int, int], DataFrame]


def _seeded_color_trials(
    pairs: DataFrame, n_colors: int, n_trials: int, seed: int
) -> DataFrame:
    return color_trials(pairs, n_colors, seeded_draws(n_trials, seed))


ESTIMATORS: Mapping[str, Estimator] = {
    NODE_COLORS: _seeded_color_trials,
    SPARK_PARTITIONS: partition_trials,
}


def sweep_estimators(
    pairs: DataFrame,
    estimators: Mapping[str, Estimator],
    settings: Settings,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``method, n_colors, n_trials, mean_estimate`` for named estimators such as those in ``ESTIMATORS``.

    Each estimator draws its own sample per setting, so rows are computed independently and no exact count runs
    unless a setting requires it. The mean is rounded down.
    """
    if not estimators or not settings:
        raise ValueError("a sweep needs at least one estimator and one setting")
    for n_colors, n_trials in settings:
        check_colors(n_colors)
        validate_trial_count(n_trials)
    means = (
        estimator(pairs, c, r, seed)
        .agg(
            F.expr(
                f"nvl(sum(cast(estimate AS decimal(28, 0))), 0) DIV {r} AS mean_estimate"
            )
        )
        .select(
            F.lit(method).alias("method"),
            F.expr(f"{c}L AS n_colors"),
            F.expr(f"{r}L AS n_trials"),
            "*",
        )
        for method, estimator in estimators.items()
        for c, r in dict.fromkeys(map(tuple, settings))
    )
    return reduce(DataFrame.unionByName, means)


def sweep_trials(
    graph: Graph,
    settings: Settings = SWEEP_SETTINGS,
    seed: int = DEFAULT_SEED,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return ``by..., true_count, trial, method, n_colors, n_trials, estimate`` for both methods at all settings.

    The sweep needs the exact count anyway, so triangles are enumerated once and each trial counts those in its
    sample. The estimates match ``color_trials`` and ``partition_trials`` at the cost of one enumeration instead
    of dozens. If ``graph.by`` is set, ``groups`` lists the graph keys.
    """
    for _, n_trials in settings:
        validate_trial_count(n_trials)
    draws = seeded_draws(max(n_trials for _, n_trials in settings), seed)
    predicates = {}
    for c in {n_colors for n_colors, _ in settings}:
        predicates[f"{NODE_COLORS}_{c}"] = same_color("u", "v", "w", n_colors=c)
        predicates[f"{SPARK_PARTITIONS}_{c}"] = edges_in_same_part(c, seed)
    sample_flags = explode_parameters(graph.triangles(), draws).select(
        *graph.by,
        "trial",
        F.lit(1).alias("true_count"),
        *(col.cast("int").alias(name) for name, col in predicates.items()),
    )
    counts = sum_by(
        sample_flags,
        [*graph.by, "trial"],
        expected_trials(graph.spark, graph.by, groups, range(len(draws))),
    )
    stack_rows = [
        f"'{method}', {c}L, {r}L, {method}_{c} * {c * c}"
        for method in (NODE_COLORS, SPARK_PARTITIONS)
        for c, r in dict.fromkeys(settings)
    ]
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (method, n_colors, n_trials, estimate)"
    return counts.selectExpr(*graph.by, "true_count", "trial", unpivot_expr).where(
        "trial < n_trials"
    )


@single_graph
def sweep_accuracy(
    graph: Graph, settings: Settings = SWEEP_SETTINGS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Summarize the spread of the estimates and the relative error of their median for each method and setting."""
    summary = summarize_trials(
        sweep_trials(graph, settings, seed),
        ["method", "n_colors", "n_trials", "true_count"],
    )
    return summary.selectExpr(
        "*", "try_divide(median_estimate - true_count, true_count) AS rel_error"
    )


def sweep_table(
    graph: Graph,
    settings: Settings = SWEEP_SETTINGS,
    seed: int = DEFAULT_SEED,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Pivot the floored mean estimates into one row per ``by..., method`` and one ``c<C>r<R>`` column per setting."""
    label_expr = "concat('c', n_colors, 'r', n_trials) AS setting"
    trials = sweep_trials(graph, settings, seed, groups).selectExpr("*", label_expr)
    means = summarize_trials(trials, [*graph.by, "method", "setting"])
    labels = [f"c{c}r{r}" for c, r in dict.fromkeys(settings)]
    return (
        means.groupBy(*graph.by, "method")
        .pivot("setting", labels)
        .agg(F.first("mean_estimate"))
    )


@single_graph
def count_and_estimate(graph: Graph, n_colors: int, draw: Draw) -> DataFrame:
    """Return the exact count and one coloring estimate as a single ``n_edges, triangles, estimate`` row."""
    is_sampled = same_color("u", "v", "w", n_colors=n_colors, draw=draw)
    sample_flags = graph.triangles().select(is_sampled.alias("survives"))
    counts = aggregate(
        sample_flags,
        [],
        triangles="count(1)",
        estimate=f"count_if(survives) * {n_colors**2}",
    )
    return counts.selectExpr(f"{graph.n_edges}L AS n_edges", "*")


@single_graph
def forecast_error(graph: Graph, color_counts: Sequence[int]) -> DataFrame:
    """Compute the standard deviation of both estimators for each color count, assuming ideal randomness.

    With T triangles, of which K pairs share an edge, partitioning has variance ``T(C^2 - 1)`` and coloring adds
    ``2K(C - 1)``. Averaging ``trials_needed`` coloring trials reduces the standard error to 1% of T.
    """
    totals = aggregate(
        triangles_per_edge(graph),
        [],
        triangles="nvl(sum(support), 0) DIV 3",
        shared_pairs=f"nvl(sum({pair_count('support')}), 0)",
    )
    # Use decimals so the ceiling division is exact and T^2 can exceed 64 bits.
    variances = totals.selectExpr(
        "*", f"explode(array({', '.join(f'{c}L' for c in color_counts)})) AS n_colors"
    ).selectExpr(
        "*",
        "cast(triangles AS decimal(19, 0)) * triangles AS squared",
        "cast(triangles AS decimal(19, 0)) * (n_colors * n_colors - 1) AS partition_variance",
        "partition_variance + cast(shared_pairs AS decimal(19, 0)) * 2 * (n_colors - 1) AS color_variance",
    )
    return variances.selectExpr(
        "n_colors",
        "triangles",
        "shared_pairs",
        "sqrt(partition_variance) AS partition_sd",
        "sqrt(color_variance) AS color_sd",
        "if(triangles = 0, NULL, greatest(1, (10000 * color_variance + squared - 1) DIV squared)) AS trials_needed",
    )


def audit_collisions(
    graph: Graph,
    n_colors: int,
    draw: Draw,
    large_draw: Draw,
    large_prime: int,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Count triangles whose vertex IDs collide modulo ``DEFAULT_PRIME``, and compute an estimate with each prime.

    Colliding IDs share a color in every trial, so their triangles are oversampled and inflate the estimate.
    """
    u, v, w = (f"pmod({vertex_col}, {DEFAULT_PRIME})" for vertex_col in "uvw")
    in_small_prime_sample = same_color("u", "v", "w", n_colors=n_colors, draw=draw)
    in_large_prime_sample = same_color(
        "u", "v", "w", n_colors=n_colors, draw=large_draw, prime=large_prime
    )
    collisions_expr = f"int({u} = {v}) + int({u} = {w}) + int({v} = {w})"
    contributions = graph.triangles().select(
        *graph.by,
        F.expr("1 AS triangles"),
        F.expr(f"int({collisions_expr} = 1) AS two_alike"),
        F.expr(f"int({collisions_expr} = 3) AS three_alike"),
        (in_small_prime_sample.cast("bigint") * n_colors**2).alias(
            "small_prime_estimate"
        ),
        (in_large_prime_sample.cast("bigint") * n_colors**2).alias(
            "large_prime_estimate"
        ),
    )
    return sum_by(contributions, graph.by, groups)


def search_color_count(
    pairs: DataFrame, draw: Draw, most_colors: int = 64, min_triangles: int = 1_000
) -> DataFrame:
    """Halve the color count until at least ``min_triangles`` triangles are sampled or one color remains.

    Returns ``n_colors, n_edges, sampled, estimate, chosen``. Vertices that share a color out of 2C also share one
    out of C, so each pass enumerates one sample and derives the sparser samples from the same edges.
    """
    if most_colors < 1 or most_colors.bit_count() != 1:
        raise ValueError(
            f"the search must start from a power of two, not {most_colors}"
        )
    pass_results, chosen_n_colors = [], None
    for color_counts in batched(
        (most_colors >> i for i in range(most_colors.bit_length())), HALVINGS_PER_PASS
    ):
        result = store(
            _nested_samples(pairs, draw, color_counts),
            chosen=f"max(if(sampled >= {min_triangles}, n_colors, NULL))",
        )
        pass_results.append(result.frame)
        if chosen_n_colors := result.metrics["chosen"]:
            break
    chosen_n_colors = chosen_n_colors or 1
    return (
        reduce(DataFrame.unionByName, pass_results)
        .where(f"n_colors >= {chosen_n_colors}")
        .selectExpr(
            "*",
            "sampled * n_colors * n_colors AS estimate",
            f"n_colors = {chosen_n_colors} AS chosen",
        )
    )


def _nested_samples(
    pairs: DataFrame, draw: Draw, color_counts: Sequence[int]
) -> DataFrame:
    subgraph = Graph(
        pairs.where(same_color("u", "v", n_colors=min(color_counts), draw=draw))
    )
    n_colors_expr = (
        f"explode(array({', '.join(f'{c}L' for c in color_counts)})) AS n_colors"
    )
    sampled = (
        subgraph.edges_and_triangles()
        .selectExpr("*", n_colors_expr)
        .where(same_color("u", "v", "w", n_colors="n_colors", draw=draw))
        .selectExpr("n_colors", "n_edges", "triangles AS sampled")
    )
    return sum_by(
        sampled,
        ["n_colors"],
        single_row_frame(subgraph.spark).selectExpr(n_colors_expr),
    )
