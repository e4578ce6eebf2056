"""Jobs that estimate the triangle count of ``graph_edges`` and compare the estimators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wedgework.functions.coloring import color, seeded_draws
from wedgework.functions.hashing import DEFAULT_SEED, edge_bucket
from wedgework.jobs.inputs import load_graph, read_edge_pairs
from wedgework.operators import estimators, sampling, series, sweeps
from wedgework.operators.clustering import estimate_per_vertex
from wedgework.operators.edges import deal_rows
from wedgework.operators.graph import Graph
from wedgework.operators.reports import summarize_records
from wedgework.operators.rewiring import compare_with_rewired
from wedgework.operators.spectral import estimate_from_spectrum
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import explode_parameters
from wedgework.sources.edge_lists import read_edge_list
from wedgework.sources.folders import new_folder
from wedgework.sources.tables import read_table


def run_summary(
    spark: SparkSession,
    data_dir: str,
    n_colors: int = 4,
    n_trials: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Summarize the edge table with its record count, repeated coloring estimates and a partition estimate.

    Returns one row: ``n_colors, n_trials, n_edges, color_mean, color_median, partition_estimate``.
    """
    return summarize_records(
        read_table(spark, data_dir, "graph_edges"),
        n_colors,
        seeded_draws(n_trials, seed),
        seed,
    )


def node_color_estimate(
    spark: SparkSession, data_dir: str, n_colors: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute a single coloring estimate, with edge and triangle counts per color.

    Returns one row per ``color``. ``estimate`` covers the whole graph and is the same in every row.
    """
    monochromatic_edges = estimators.color_subgraph_edges(
        read_edge_pairs(spark, data_dir), n_colors, seeded_draws(1, seed)[0]
    )
    return estimators.estimate_by_part(monochromatic_edges, "color", n_colors)


def random_partition_estimate(
    spark: SparkSession, data_dir: str, n_buckets: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute a single random-partition estimate, with edge and triangle counts per bucket.

    Returns one row per ``bucket``. ``estimate`` covers the whole graph and is the same in every row.
    """
    bucketed_edges = read_edge_pairs(spark, data_dir).withColumn(
        "bucket", edge_bucket(n_buckets, seed)
    )
    return estimators.estimate_by_part(bucketed_edges, "bucket", n_buckets)


def existing_layout_estimate(
    spark: SparkSession, data_dir: str, n_shards: int = 8
) -> DataFrame:
    """Compute the partition estimate over the table's existing shards.

    Returns one row per ``shard``. An edge duplicated across shards counts in each, which inflates ``estimate``.
    """
    return estimators.estimate_from_layout(
        read_table(spark, data_dir, "graph_edges"), "shard", n_shards
    )


def own_partition_estimate(
    spark: SparkSession,
    data_dir: str | None = None,
    records: DataFrame | str | None = None,
    n_partitions: int = 4,
) -> DataFrame:
    """Compute the partition estimate over the input's existing Spark partitions and list the edges in each.

    ``records`` is a DataFrame with ``src, dst`` or the path of an edge list, and is not repartitioned. It defaults to
    ``graph_edges`` repartitioned into ``n_partitions``. Returns ``part_no, u, v, copies, triangles, estimate``.
    """
    if isinstance(records, str):
        records = read_edge_list(spark, records)
    elif records is None and data_dir is None:
        raise ValueError("give edge records, or a folder with the table graph_edges")
    elif records is None:
        records = (
            read_table(spark, data_dir, "graph_edges")
            .select("src", "dst")
            .repartition(n_partitions)
        )
    return estimators.estimate_from_partitions(records)


def round_robin_estimate(
    spark: SparkSession, data_dir: str, n_parts: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the partition estimate after assigning distinct edges round-robin to equal-sized partitions.

    Returns one row per ``part_no``. Unlike random bucketing, the assignment depends on the input's Spark partitioning.
    """
    partitioned_edges = store(
        deal_rows(read_edge_pairs(spark, data_dir).distinct(), n_parts, seed)
    ).frame
    return estimators.estimate_by_part(partitioned_edges, "part_no", n_parts)


def repeated_color_estimates(
    spark: SparkSession,
    data_dir: str,
    n_colors: int = 4,
    n_trials: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the coloring estimator repeatedly and return one row per trial.

    ``n_edges`` and ``sampled`` count the edges and triangles in the trial's sample.
    """
    return estimators.color_trials(
        read_edge_pairs(spark, data_dir), n_colors, seeded_draws(n_trials, seed)
    )


def repeated_partition_estimates(
    spark: SparkSession,
    data_dir: str,
    n_parts: int = 4,
    n_trials: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the random-partition estimator repeatedly and return one row per trial."""
    return estimators.partition_trials(
        read_edge_pairs(spark, data_dir), n_parts, n_trials, seed
    )


def resumable_color_trials(
    spark: SparkSession, data_dir: str, n_colors: int = 8, output_dir: str | None = None
) -> DataFrame:
    """Run one coloring trial per row of ``hash_draws``, resuming from any results already in ``output_dir``.

    Returns ``trial, n_edges, sampled, estimate``. Each trial is written atomically and never duplicated.
    """
    draws = read_table(spark, data_dir, "hash_draws")
    output_path = output_dir or new_folder(spark, "color-trials")
    return series.resume_trials(
        read_edge_pairs(spark, data_dir), n_colors, draws, output_path
    )


def trials_until_stable(
    spark: SparkSession, data_dir: str, n_colors: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Run coloring trials from ``hash_draws`` until the mean's relative standard error is within ``tolerance``.

    Returns ``trial, estimate, running_mean, std_error, stable`` up to the first stable trial, or for all trials if
    the mean does not converge.
    """
    draws = read_table(spark, data_dir, "hash_draws")
    return series.repeat_until_stable(
        read_edge_pairs(spark, data_dir), n_colors, draws, tolerance
    )


def color_count_search(
    spark: SparkSession,
    data_dir: str,
    most_colors: int = 64,
    enough: int = 1_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find a cheap, usable estimate for an unknown graph by halving the color count until enough triangles are sampled.

    Returns one row per ``n_colors`` tried, with the last marked ``chosen``.
    """
    return sweeps.search_color_count(
        read_edge_pairs(spark, data_dir), seeded_draws(1, seed)[0], most_colors, enough
    )


def estimator_accuracy_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: sweeps.Settings = sweeps.SWEEP_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare the mean, median and spread of both estimators' trials with the exact count.

    Returns one row per ``method`` and setting. ``rel_error`` is the relative error of the median, or null if the
    graph has no triangles.
    """
    return sweeps.sweep_accuracy(load_graph(spark, data_dir), settings, seed)


def _run_vertex_sample_trials(
    pairs: DataFrame, n_colors: int, n_trials: int, seed: int
) -> DataFrame:
    """Count triangles among vertices of color 0 and scale by ``n_colors**3``, as an example of a custom estimator."""
    in_sample = (color("u", n_colors) == 0) & (color("v", n_colors) == 0)
    sampled_graphs = Graph(
        explode_parameters(pairs, seeded_draws(n_trials, seed)).where(in_sample),
        ["trial"],
    )
    return sampled_graphs.totals().selectExpr(
        "trial", f"triangles * {n_colors**3} AS estimate"
    )


def chosen_estimator_sweep(
    spark: SparkSession,
    data_dir: str,
    methods: Sequence[str] | Mapping[str, sweeps.Estimator] = (
        sweeps.NODE_COLORS,
        "VertexSample",
    ),
    settings: sweeps.Settings = ((2, 5), (4, 5), (8, 5)),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the floored mean estimate for each estimator and setting, without running an exact count.

    ``methods`` maps names to custom estimators, or lists built-in ones from ``NodeColors``, ``SparkPartitions`` and
    ``VertexSample``. Returns ``method, n_colors, n_trials, mean_estimate``.
    """
    if not isinstance(methods, Mapping):
        builtin_estimators = {
            **sweeps.ESTIMATORS,
            "VertexSample": _run_vertex_sample_trials,
        }
        if not builtin_estimators.keys() >= set(methods):
            raise ValueError(
                f"the estimators known by name are {', '.join(builtin_estimators)}"
            )
        methods = {name: builtin_estimators[name] for name in methods}
    return sweeps.sweep_estimators(
        read_edge_pairs(spark, data_dir), methods, settings, seed
    )


def random_graph_baseline(
    spark: SparkSession, data_dir: str, n_trials: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the triangle count with randomly rewired graphs to check whether vertex degrees alone explain it.

    Returns one row per ``trial`` with the rewired graph's ``n_edges`` and ``triangles``. ``ratio`` is ``observed``
    divided by the mean triangle count of the trials.
    """
    return compare_with_rewired(load_graph(spark, data_dir), n_trials, seed)


def estimator_error_forecast(
    spark: SparkSession,
    data_dir: str,
    color_counts: Sequence[int] = (1, 2, 4, 8, 16, 32, 64),
) -> DataFrame:
    """Predict each estimator's standard deviation on this graph, to help choose the color and trial counts.

    Returns one row per ``n_colors``, with both standard deviations and the coloring ``trials_needed`` for a 1%
    relative standard error.
    """
    return sweeps.forecast_error(load_graph(spark, data_dir), color_counts)


def local_triangle_estimates(
    spark: SparkSession,
    data_dir: str,
    n_colors: int = 4,
    n_trials: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate per-vertex triangle counts by coloring.

    Returns ``vertex_id, degree, sampled, estimate``, where ``sampled`` is summed over the trials.
    """
    return estimate_per_vertex(
        read_edge_pairs(spark, data_dir), n_colors, seeded_draws(n_trials, seed)
    )


def edge_sampling_estimate(
    spark: SparkSession,
    data_dir: str,
    keep_one_in: int = 4,
    n_trials: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the triangle count by random edge sampling, as an alternative to coloring and partitioning.

    Returns ``trial, n_kept, sampled, estimate``.
    """
    trials = estimators.edge_sampling_trials(
        read_edge_pairs(spark, data_dir), keep_one_in, n_trials, seed
    )
    return trials.withColumnRenamed("n_edges", "n_kept")


def wedge_sampling_estimate(
    spark: SparkSession, data_dir: str, n_draws: int = 10_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the fraction of closed wedges (two-edge paths) in each degree band by wedge sampling.

    Returns ``band, n_vertices, wedges, closed_share``. Only ``closed_share`` is approximate.
    """
    return sampling.closure_by_degree_band(
        store(read_edge_pairs(spark, data_dir).distinct()).frame, n_draws, seed
    )


def triangle_sample(
    spark: SparkSession, data_dir: str, size: int = 1_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample triangles uniformly for inspection.

    Returns ``size`` distinct rows with ``u < v < w``, or all triangles if there are fewer.
    """
    return sampling.sample_triangles(load_graph(spark, data_dir), size, seed)


def spectral_triangle_estimate(
    spark: SparkSession,
    data_dir: str,
    n_eigenvalues: int = 8,
    tolerance: float = 0.02,
    n_probes: int = 144,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the triangle count from the largest-magnitude eigenvalues of the adjacency matrix.

    Returns one row per eigenvalue, with the cumulative contribution in ``leading_triangles``. ``estimate`` and its
    ``std_error`` cover the whole graph and also account for the rest of the spectrum.
    """
    return estimate_from_spectrum(
        load_graph(spark, data_dir), n_eigenvalues, tolerance, n_probes, seed
    )
