"""Tests for community detection on graphs that span multiple Spark tasks."""

from collections import Counter

from tests import brute
from tests.compare import to_sorted_rows
from tests.settings import spark_setting
from tests.shuffles import linked_cliques, shuffled
from tests.tables import make_edges_df
from wedgework import Graph
from wedgework.operators import communities


def test_triangle_percolation_within_and_across_blocks(spark):
    triangle_strip = [(x, x + step) for x in range(-900, -10) for step in (1, 2)]
    edges = linked_cliques(100, 15)[1].union(triangle_strip)
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), shuffled(
        spark
    ) as shuffle_metrics:
        actual = to_sorted_rows(
            communities.percolate_triangles(make_edges_df(spark, edges))
        )
    triangles = brute.triangles(edges)
    component_by_edge = brute.components(
        [((u, v), edge) for u, v, w in triangles for edge in ((u, w), (v, w))]
    )
    expected = Counter(
        (*component_by_edge[triangle[:2]], x)
        for triangle in triangles
        for x in triangle
    )
    assert actual == sorted((*member, n) for member, n in expected.items())
    assert shuffle_metrics.n_bytes / len(edges) < 280


def test_degree_lookup_does_not_shuffle_low_similarity_edges(spark):
    cliques, edges = linked_cliques(20, 8)
    n = 20_000
    mesh_df = spark.range(n).selectExpr(
        "-1 - id AS u", "explode(sequence(1, 9, 2)) AS step"
    )
    mesh_df = mesh_df.selectExpr(
        "7919 * u AS src", f"7919 * (-1 - pmod(step - 1 - u, {n})) AS dst"
    )
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        graph = Graph.from_records(mesh_df.union(make_edges_df(spark, edges)))
        with shuffled(spark) as shuffle_metrics:
            actual = to_sorted_rows(communities.cluster_by_similarity(graph))
    cores = [(x, "core", min(clique)) for clique in cliques for x in clique]
    assert actual == sorted(
        [
            *cores,
            (0, "bridge", None),
            *((-7919 * x, "outlier", None) for x in range(1, n + 1)),
        ]
    )
    assert shuffle_metrics.n_bytes / graph.n_edges < 75
