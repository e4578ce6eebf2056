"""Tests for triangle-weighted PageRank on a graph that spans multiple blocks."""

from collections import Counter

import pytest

from tests import brute
from tests.settings import spark_setting
from tests.shuffles import linked_cliques, shuffled
from tests.tables import make_edges_df
from wedgework import Graph
from wedgework.operators.ranking import triangle_rank


def walk(edges, n_steps):
    weighted_edges = [
        (x, y, n)
        for (u, v), n in brute.edge_supports(edges).items()
        if n
        for x, y in ((u, v), (v, u))
    ]
    out_weights = Counter()
    for src, _, weight in weighted_edges:
        out_weights[src] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(n_steps):
        prev_scores = scores
        scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for src, dst, weight in weighted_edges:
            scores[dst] += 0.85 * prev_scores[src] * weight / out_weights[src]
    return scores


def test_iterations_shuffle_scores_not_edges(spark):
    _, edges = linked_cliques(120, 20)
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        graph = Graph(make_edges_df(spark, edges))
        with shuffled(spark) as shuffle_metrics:
            actual = dict(triangle_rank(graph, n_steps=7).collect())
    assert actual == pytest.approx(walk(edges, 7), rel=1e-9)
    assert shuffle_metrics.n_bytes / len(edges) < 120
