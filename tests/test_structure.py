"""Tests for connected components, k-cores, k-trusses and communities against brute-force results."""

import random
from itertools import combinations, pairwise

import pytest

from tests import brute
from tests.compare import to_sorted_rows
from tests.tables import EDGE_CASE_TABLES, make_edges_df, read_rows
from wedgework import Graph
from wedgework.jobs import files
from wedgework.operators import components
from wedgework.operators.components import connected_components
from wedgework.operators.modularity import triangle_modularity
from wedgework.plans.checkpoints import store


@pytest.fixture(params=["small_dir", "odd_dir"])
def data(request):
    """Return a data directory and its edges. ``odd_dir`` also exercises the code paths for large inputs."""
    if request.param == "odd_dir":
        request.getfixturevalue("shuffled_joins")
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute.simple(read_rows(data_dir, "graph_edges", "src", "dst"))


def to_edge_rows(values_by_edge):
    return sorted((*edge, value) for edge, value in values_by_edge.items())


def expected_core_rows(edges):
    adjacency = brute.neighbors(edges)
    return sorted(
        (vertex, len(adjacency[vertex]), k)
        for vertex, k in brute.core_numbers(edges).items()
    )


@pytest.mark.parametrize("remainder_links", [0, 100_000])
def test_connected_components_on_long_paths(spark, remainder_links):
    edges = [
        *pairwise(range(-500, 500)),
        *pairwise(random.Random(2).sample(range(600, 9000), 700)),
        (555, 555),
    ]
    result = connected_components(make_edges_df(spark, edges), remainder_links)
    assert dict(to_sorted_rows(result.frame)) == brute.components(edges)


def test_modularity_finds_planted_communities(spark, shuffled_joins):
    groups = [range(start, start + 8) for start in range(-40, 40, 10)]
    edges = [pair for group in groups for pair in combinations(group, 2)] + [(38, 39)]
    edges += [
        (group[-1], x) for group, next_group in pairwise(groups) for x in next_group[:2]
    ]
    result = to_sorted_rows(triangle_modularity(Graph(make_edges_df(spark, edges))))
    assert {x: label for x, label, _ in result} == {
        x: group[0] for group in groups for x in group
    } | {38: 38, 39: 39}
