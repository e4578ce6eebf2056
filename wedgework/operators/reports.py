"""Per-file reports on edge lists. All files are processed in one job, and rejected files get null results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.coloring import Draw, same_color
from wedgework.functions.hashing import DEFAULT_SEED
from wedgework.functions.measures import floored_mean
from wedgework.functions.parsing import base_name
from wedgework.operators.clustering import triangles_per_vertex
from wedgework.operators.estimators import (
    color_sample,
    color_trials,
    edges_in_same_part,
    with_trials,
)
from wedgework.operators.graph import Graph, undirected
from wedgework.operators.sweeps import SWEEP_SETTINGS, Settings, sweep_table
from wedgework.plans.groups import (
    aggregate,
    explode_parameters,
    single_row_frame,
    sum_by,
)
from wedgework.sources.edge_lists import EdgeFiles


def run_report(
    files: EdgeFiles, n_colors: int, draws: Sequence[Draw], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report each file's line count, mean and median coloring estimates, and random-partition estimate."""
    triangles = _estimate_with_random_parts(
        undirected(files.records()), ["file_id"], n_colors, seed
    )
    estimates = _combine_estimates(triangles, n_colors, draws, files.accepted())
    return (
        files.verdicts()
        .join(estimates, "file_id", "left")
        .withColumn("dataset", base_name("file_path"))
        .selectExpr(
            "file_id",
            "dataset",
            f"{n_colors}L AS n_colors",
            f"{len(draws)}L AS n_trials",
            "status",
            "if(n_bad = 0, n_lines, NULL) AS n_edges",
            "color_mean",
            "color_median",
            "partition_estimate",
        )
    )


def median_report(files: EdgeFiles, n_colors: int, draws: Sequence[Draw]) -> DataFrame:
    """Report each file's median coloring estimate and an estimate from round-robin partitioning by line number."""
    triangles = _estimate_with_assigned_parts(
        undirected(files.records()), n_colors, draws
    )
    estimates = _combine_estimates(triangles, n_colors, draws, files.accepted())
    return (
        files.verdicts()
        .join(estimates, "file_id", "left")
        .selectExpr(
            "file_id",
            "file_path AS dataset",
            f"{len(draws)}L AS n_trials",
            "status",
            "color_median",
            "partition_estimate",
        )
    )


def trial_report(files: EdgeFiles, n_colors: int, draws: Sequence[Draw]) -> DataFrame:
    """Report the estimate from each coloring trial, with one row per file and trial."""
    trials = color_trials(
        undirected(files.records()), n_colors, draws, ["file_id"], files.accepted()
    )
    report = with_trials(files.verdicts(), [draw.trial for draw in draws]).join(
        trials, ["file_id", "trial"], "left"
    )
    return report.selectExpr(
        "file_id",
        "trial",
        "file_path AS dataset",
        f"{n_colors}L AS n_colors",
        "n_lines AS n_edges",
        "status",
        "estimate",
    )


def exact_report(files: EdgeFiles) -> DataFrame:
    """Report exact counts of lines, distinct edges, vertices and triangles for each file."""
    vertices = triangles_per_vertex(Graph.from_records(files.records(), ["file_id"]))
    counts = vertices.selectExpr("file_id", "1 AS n_vertices", "degree", "triangles")
    totals = sum_by(counts, ["file_id"], files.accepted())
    return (
        files.verdicts()
        .join(totals, "file_id", "left")
        .selectExpr(
            "file_id",
            "status",
            "if(n_bad = 0, n_lines, NULL) AS n_edges",
            "degree DIV 2 AS n_simple_edges",
            "n_vertices",
            "triangles DIV 3 AS triangles",
        )
    )


def sweep_report(
    files: EdgeFiles, settings: Settings = SWEEP_SETTINGS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the coloring and partition estimators at every setting for each accepted file."""
    return sweep_table(
        Graph.from_records(files.records(), ["file_id"]),
        settings,
        seed,
        files.accepted(),
    )


def summarize_records(
    records: DataFrame, n_colors: int, draws: Sequence[Draw], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the ``run_report`` metrics as a single row for a DataFrame of raw ``src, dst`` records."""
    triangles = _estimate_with_random_parts(undirected(records), [], n_colors, seed)
    estimates = _combine_estimates(
        triangles, n_colors, draws, single_row_frame(records.sparkSession)
    )
    metrics = aggregate(records, [], n_edges="count(1)").unionByName(
        estimates, allowMissingColumns=True
    )
    return sum_by(metrics, []).selectExpr(
        f"{n_colors}L AS n_colors", f"{len(draws)}L AS n_trials", "*"
    )


def _estimate_with_random_parts(
    edges: DataFrame, by: Sequence[str], n_partitions: int, seed: int
) -> DataFrame:
    """Enumerate triangles and flag them for the coloring and random-partition estimators.

    An edge's partition is determined by its endpoints, so both estimators can share one enumeration.
    """
    flags = {
        "for_colors": F.lit(True),
        "in_a_part": edges_in_same_part(n_partitions, seed, trial=0),
    }
    return Graph(edges, by).triangles().withColumns(flags)


def _estimate_with_assigned_parts(
    edges: DataFrame, n_colors: int, draws: Sequence[Draw]
) -> DataFrame:
    """Enumerate triangles and flag them for the coloring and round-robin partition estimators.

    Duplicate edges may land in different partitions, so each partition is a separate graph, as is the coloring sample.
    """
    partitioned = edges.selectExpr(
        "file_id", f"pmod(line_no, {n_colors}) AS part", "u", "v"
    )
    sampled = color_sample(partitioned, n_colors, draws).withColumn("part", F.lit(-1))
    triangles = Graph(partitioned.unionByName(sampled), ["file_id", "part"]).triangles()
    return triangles.selectExpr("*", "part < 0 AS for_colors", "part >= 0 AS in_a_part")


def _combine_estimates(
    triangles: DataFrame, n_colors: int, draws: Sequence[Draw], groups: DataFrame
) -> DataFrame:
    """Return ``color_mean, color_median, partition_estimate`` for each row of ``groups``.

    The columns of ``groups`` are the grouping keys for ``triangles``.
    """
    by, scale = groups.columns, n_colors**2
    is_sampled = F.col("for_colors") & same_color("u", "v", "w", n_colors=n_colors)
    contributions = (
        explode_parameters(triangles, draws)
        .withColumn("survives", is_sampled)
        .selectExpr(
            *by,
            "trial",
            f"if(survives, {scale}L, 0) AS by_color",
            f"if(in_a_part, {scale}L, 0) AS by_partition",
        )
    )
    return aggregate(
        sum_by(
            contributions,
            [*by, "trial"],
            with_trials(groups, [draw.trial for draw in draws]),
        ),
        by,
        color_mean=floored_mean("by_color"),
        color_median="median(by_color)",
        partition_estimate="max(by_partition)",
    )
