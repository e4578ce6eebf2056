"""Tests for triangle sampling, wedge sampling and the spectral triangle estimate."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests import brute
from tests.compare import to_sorted_rows
from tests.tables import EDGE_CASE_TABLES, make_edges_df, read_rows
from wedgework import Graph
from wedgework.jobs import estimates
from wedgework.operators import sampling

EDGE_CASE_EDGES = brute.simple(EDGE_CASE_TABLES["graph_edges"])


def test_triangle_sample_is_uniform_and_deterministic(spark, small_dir):
    edges = brute.simple(read_rows(small_dir, "graph_edges", "src", "dst"))
    population = brute.triangles(edges)
    sample = to_sorted_rows(estimates.triangle_sample(spark, small_dir))
    assert len(set(sample)) == 1000 and population.issuperset(sample)
    counts = Counter(x for triangle in sample for x in triangle)
    assert all(
        abs(counts[x] / 1000 - n / len(population)) < 0.05
        for x, n in brute.vertex_triangle_counts(edges).items()
    )
    assert (
        to_sorted_rows(
            sampling.sample_triangles(
                Graph(make_edges_df(spark, edges).repartition(3)), 1000
            )
        )
        == sample
    )


def test_small_graph_sample_contains_all_triangles(spark):
    edges = list(combinations(range(5), 2))
    assert to_sorted_rows(
        sampling.sample_triangles(Graph(make_edges_df(spark, edges)), 1000)
    ) == sorted(brute.triangles(edges))


def test_wedge_sampling_matches_closure_rates_regardless_of_partitioning(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(sampling, "VERTICES_PER_CHUNK", 50)
    vertices = Counter()
    wedges = Counter()
    closed = Counter()
    triangles = brute.vertex_triangle_counts(EDGE_CASE_EDGES)
    for vertex, nbrs in brute.neighbors(EDGE_CASE_EDGES).items():
        band = 2 ** (len(nbrs).bit_length() - 1)
        vertices[band] += 1
        wedges[band] += math.comb(len(nbrs), 2)
        closed[band] += triangles[vertex]
    result = to_sorted_rows(estimates.wedge_sampling_estimate(spark, odd_dir))
    assert result == [
        (
            band,
            vertices[band],
            wedges[band],
            pytest.approx(closed[band] / wedges[band], abs=0.02),
        )
        for band in sorted(vertices.keys() - {1})
    ]
    assert (
        to_sorted_rows(
            sampling.closure_by_degree_band(
                make_edges_df(spark, EDGE_CASE_EDGES).repartition(7)
            )
        )
        == result
    )


def adjacency_eigenvalues(edges):
    vertex_index = {vertex: i for i, vertex in enumerate(brute.neighbors(edges))}
    matrix = np.zeros((len(vertex_index), len(vertex_index)))
    for u, v in edges:
        matrix[vertex_index[u], vertex_index[v]] = matrix[
            vertex_index[v], vertex_index[u]
        ] = 1
    return np.array(sorted(np.linalg.eigvalsh(matrix), key=abs, reverse=True))


def test_leading_eigenvalues_match_dense_solver(spark, odd_dir):
    expected = adjacency_eigenvalues(EDGE_CASE_EDGES)
    result = to_sorted_rows(
        estimates.spectral_triangle_estimate(spark, odd_dir, n_eigenvalues=5)
    )
    ranks, values, residuals, truncated_estimates, estimate, std_error = map(
        np.array, zip(*result)
    )
    assert ranks.tolist() == [1, 2, 3, 4, 5]
    assert values == pytest.approx(expected[:5], rel=0.01)
    assert all(
        np.abs(expected - value).min() <= residual + 1e-9
        for value, residual in zip(values, residuals)
    )
    assert truncated_estimates == pytest.approx(np.cumsum(values**3) / 6)
    exact = len(brute.triangles(EDGE_CASE_EDGES))
    assert estimate == pytest.approx(exact, abs=min(0.05 * exact, 4 * std_error[0]))


def test_spectral_estimate_is_within_five_percent_for_many_small_communities(
    spark, medium_dir
):
    exact = len(
        brute.triangles(
            brute.simple(read_rows(medium_dir, "graph_edges", "src", "dst"))
        )
    )
    for row in estimates.spectral_triangle_estimate(spark, medium_dir).collect():
        assert row.estimate == pytest.approx(
            exact, rel=0.05
        ) and row.residual <= 0.02 * abs(row.eigenvalue)
