"""Tests for block-partitioned graphs and community detection on them."""

import pytest

from tests import brute
from tests.compare import to_sorted_rows
from tests.settings import spark_setting
from tests.shuffles import linked_cliques, shuffled
from tests.tables import make_edges_df, random_edges, wheel_edges
from wedgework import Graph, triangles_per_edge
from wedgework.operators.blocks import assign_blocks
from wedgework.operators.modularity import triangle_modularity


@pytest.mark.parametrize("bridges", [True, False])
def test_edge_support_matches_brute_force_with_shuffle_joins(
    spark, shuffled_joins, bridges
):
    edges = brute.simple(
        random_edges(range(40), 0.3, seed=1)
        + wheel_edges(600, hub=20)
        + [(-1, 3), (-2, -1), (-2, 700)]
    )
    expected = sorted(
        (*edge, n) for edge, n in brute.edge_supports(edges).items() if n or bridges
    )
    assert (
        to_sorted_rows(
            triangles_per_edge(Graph(make_edges_df(spark, edges)), bridges=bridges)
        )
        == expected
    )


def test_skewed_anchor_is_split_across_blocks(spark):
    adjacency_df = spark.range(1, 5000).selectExpr(
        "id AS u", "0L AS anchor", "10000 AS work"
    )
    assigned_df, n_blocks = assign_blocks(adjacency_df, adjacency_df, ["u"])
    sizes = [n for _, n in to_sorted_rows(assigned_df.groupBy("block").count())]
    assert n_blocks > 20 and sum(sizes) == 4999 and max(sizes) < 4 * 4999 / n_blocks


def test_modularity_iterations_do_not_reshuffle_edges(spark):
    cliques, edges = linked_cliques(120, 20)
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        graph = Graph(make_edges_df(spark, edges))
        with shuffled(spark) as shuffle_metrics:
            actual = to_sorted_rows(triangle_modularity(graph))
    labels = {x: label for x, label, _ in actual}
    assert (
        all(len({labels[x] for x in clique}) == 1 for clique in cliques)
        and len(set(labels.values())) == 120
    )
    assert actual[0][2] == pytest.approx(
        brute.modularity(brute.edge_supports(edges), labels)
    )
    assert shuffle_metrics.n_bytes / len(edges) < 250
