"""Tests for tiled triangle enumeration on graphs with long adjacency lists."""

import numpy as np
import pyarrow as pa

from tests import brute
from tests.settings import spark_setting
from tests.shuffles import shuffled
from tests.tables import HIGHEST, LOWEST, frame, random_edges
from wedgework import Graph


def test_tiling_lists_each_triangle_once_per_graph(spark):
    graphs = {
        seed: brute.simple(
            random_edges([LOWEST, *range(-15, 15), HIGHEST], 0.4, seed=seed)
        )
        for seed in (1, 2)
    }
    edges_df = frame(
        spark,
        "name int, u bigint, v bigint",
        [(name, *edge) for name in graphs for edge in graphs[name]],
    )
    rows = Graph(edges_df, ["name"])._tiled_lists(4).collect()
    actual = sorted(
        (name, *sorted((a, b, c)))
        for name, a, b, common_neighbors in rows
        for c in common_neighbors
    )
    assert actual == sorted(
        (name, *triangle)
        for name in graphs
        for triangle in brute.triangles(graphs[name])
    )


def test_long_adjacency_lists_are_not_shuffled_to_every_neighbor(spark):
    adjacency = np.triu(np.random.default_rng(4).random((1500, 1500)) < 0.12, 1).astype(
        np.float32
    )
    edges = pa.table(
        [endpoints * 1_000_003 for endpoints in adjacency.nonzero()], names=["u", "v"]
    )
    with (
        spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        spark_setting(spark, "spark.sql.shuffle.partitions", "100"),
    ):
        graph = Graph(spark.createDataFrame(edges))
        with shuffled(spark) as shuffle_metrics:
            n_triangles = graph.triangles().count()
    assert n_triangles == (adjacency @ adjacency * adjacency).sum(dtype=float)
    assert shuffle_metrics.n_bytes / len(edges) < 120
