"""Test exact triangle counting on known graphs, random graphs (against brute force) and graphs with hubs."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute
from tests.compare import to_sorted_rows
from tests.tables import (
    HIGHEST,
    LOWEST,
    frame,
    make_edges_df,
    random_edges,
    wheel_edges,
)
from wedgework import Graph, triangles_per_edge, triangles_per_vertex
from wedgework.jobs.inputs import load_graph, read_edge_pairs
from wedgework.operators.clustering import transitivity
from wedgework.operators.graph import BUNDLE_SIZE

# Graph name -> (input records, expected distinct edge count, expected triangle count).
KNOWN_GRAPHS = {
    "triangle": ([(1, 2), (2, 3), (3, 1)], 3, 1),
    "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], 4, 0),
    "diamond": ([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)], 5, 2),
    "bowtie": ([(1, 2), (1, 3), (2, 3), (3, 4), (3, 5), (4, 5)], 6, 2),
    "clique": (list(combinations(range(4), 2)), 6, 4),
    "dirty": ([(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3), (None, 1)], 3, 1),
    "extreme": ([(LOWEST, 0), (0, HIGHEST), (HIGHEST, LOWEST)], 3, 1),
    "large clique": (list(combinations(range(200), 2)), 19_900, 1_313_400),
}
ends = st.sampled_from([LOWEST, -3, -1, 0, 1, 2, 3, 8192, HIGHEST, None])


def test_counts_multiple_known_graphs_grouped_by_key(spark):
    records = [
        (name, *record)
        for name, (edges, _, _) in KNOWN_GRAPHS.items()
        for record in edges
    ]
    graphs = Graph.from_records(
        frame(spark, "name string, src bigint, dst bigint", records), ["name"]
    )
    assert to_sorted_rows(graphs.totals()) == sorted(
        (name, *counts) for name, (_, *counts) in KNOWN_GRAPHS.items()
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(ends, ends), min_size=15, max_size=60))
def test_triangles_of_arbitrary_records_match_simple_graph(spark, records):
    edges = brute.simple(records)
    triples = combinations(sorted(brute.neighbors(edges)), 3)
    graph = Graph.from_records(frame(spark, "src bigint, dst bigint", records))
    assert to_sorted_rows(graph.triangles()) == [
        t for t in triples if edges.issuperset(combinations(t, 2))
    ]


def test_counts_per_vertex_and_edge(spark):
    edges = brute.simple(
        random_edges(range(40), 0.3, seed=1) + wheel_edges(600, hub=20)
    )
    graph = Graph(make_edges_df(spark, edges))
    triangle_counts = brute.vertex_triangle_counts(edges)
    degrees = sorted(
        (x, len(neighbors)) for x, neighbors in brute.neighbors(edges).items()
    )
    assert to_sorted_rows(graph.degrees.frame) == degrees
    assert to_sorted_rows(triangles_per_vertex(graph)) == [
        (x, degree, triangle_counts[x]) for x, degree in degrees
    ]
    assert to_sorted_rows(triangles_per_edge(graph)) == sorted(
        (*edge, n) for edge, n in brute.edge_supports(edges).items()
    )


def test_labels_map_to_correct_triangle_edges(spark):
    edges = brute.simple(
        random_edges(range(-15, 15), 0.4, seed=2) + [(0, x) for x in range(-15, 900)]
    )
    labeled_df = make_edges_df(spark, edges).selectExpr(
        "*", "concat(u, '/', v) AS name"
    )
    expected = sorted(
        (u, v, w, f"{u}/{v}", f"{u}/{w}", f"{v}/{w}")
        for u, v, w in brute.triangles(edges)
    )
    assert to_sorted_rows(Graph(labeled_df, label="name").triangles()) == expected


def test_adjacency_lists_stay_bounded_when_hub_has_lowest_id(spark, shuffled_joins):
    n = 100_000
    wheel_df = spark.range(1, n + 1).selectExpr(
        f"stack(3, 0L, id, id, id % {n} + 1, 5L, 6L) AS (src, dst)"
    )
    graph = Graph.from_records(wheel_df)
    assert to_sorted_rows(graph.totals()) == [(2 * n, n)]
    assert graph.lists.frame.selectExpr("max(size(later))").first()[0] <= 3
    assert (
        graph.bundle(graph.arcs()).selectExpr("max(size(items))").first()[0]
        < 1.3 * BUNDLE_SIZE
    )


def test_counting_runs_in_jvm_with_column_pruning(spark, small_dir, capsys):
    read_edge_pairs(spark, small_dir).explain()
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in capsys.readouterr().out
    load_graph(spark, small_dir).triangles().explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    assert (
        plan.count("CASE WHEN") == 1
    ), "the lists must be intersected in one place only"


def test_single_graph_operator_rejects_multiple_graphs(spark):
    graphs = Graph(
        frame(spark, "name string, u bigint, v bigint", [("a", 1, 2), ("b", 1, 2)]),
        ["name"],
    )
    with pytest.raises(ValueError, match="one graph"):
        transitivity(graphs)


def test_last_edge_in_adjacency_list_is_counted_without_join(spark):
    graph = Graph(make_edges_df(spark, [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5)]))
    assert to_sorted_rows(graph._paired_lists().select("a", "b")) == [(1, 2)]
    assert to_sorted_rows(graph.fans()) == [
        (1, 2, [3]),
        (1, 3, []),
        (2, 3, []),
        (3, 4, []),
        (4, 5, []),
    ]
