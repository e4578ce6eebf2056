"""Tests for edge table preparation: bucketing, balanced splits, approximate counts and text export."""

import math
import os
from collections import Counter

import pytest

from tests import brute
from tests.compare import to_sorted_rows
from tests.tables import EDGE_CASE_TABLES, read_rows
from wedgework import Graph, read_edge_list, seeded_draws
from wedgework.jobs import preparation

EDGE_CASE_EDGES = brute.simple(EDGE_CASE_TABLES["graph_edges"])


def list_subdirectories(path):
    return sorted(entry.name for entry in os.scandir(path) if entry.is_dir())


def test_buckets_are_balanced_despite_degree_skew(spark, medium_dir, tmp_path):
    edges = brute.simple(read_rows(medium_dir, "graph_edges", "src", "dst"))
    rows = to_sorted_rows(
        preparation.random_edge_buckets(spark, medium_dir, output_dir=f"{tmp_path}/out")
    )
    assert rows == sorted((*edge, brute.bucket(edge, 4)) for edge in edges)
    assert list_subdirectories(tmp_path / "out") == [f"bucket={i}" for i in range(4)]
    sizes = Counter((vertex, bucket) for u, v, bucket in rows for vertex in (u, v))
    for vertex, nbrs in brute.neighbors(edges).items():
        assert all(
            abs(sizes[vertex, bucket] - len(nbrs) / 4) <= 3 * math.sqrt(len(nbrs)) + 6
            for bucket in range(4)
        )


def test_color_subgraphs_are_partitioned_by_color(spark, odd_dir, tmp_path):
    preparation.color_subgraphs(spark, odd_dir, output_dir=f"{tmp_path}/out")
    (draw,) = seeded_draws(1)
    for color in range(4):
        expected = sorted(
            edge
            for edge in EDGE_CASE_EDGES
            if {brute.color(x, 4, draw) for x in edge} == {color}
        )
        assert (
            to_sorted_rows(spark.read.parquet(f"{tmp_path}/out/color={color}"))
            == expected
        )


def test_balanced_split_preserves_all_records(spark, odd_dir, tmp_path):
    rows = to_sorted_rows(
        preparation.balanced_edge_split(spark, odd_dir, output_dir=f"{tmp_path}/out")
    )
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in EDGE_CASE_TABLES["graph_edges"]
    )
    assert all(
        abs(size - len(rows) / 4) <= 1
        for size in Counter(row[2] for row in rows).values()
    )
    assert list_subdirectories(tmp_path / "out") == [f"part_no={i}" for i in range(4)]


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_approx_graph_sizes_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_rows = [
        row
        for row in read_rows(data_dir, "graph_edges", "src", "dst", "shard")
        if brute.simple([row])
    ]
    result = to_sorted_rows(preparation.approx_graph_sizes(spark, data_dir))
    assert [row[0] for row in result] == sorted(
        {"all", *(str(row[2]) for row in valid_rows)}
    )
    for scope, n_records, n_vertices, n_edges in result:
        records = [row for row in valid_rows if scope in ("all", str(row[2]))]
        edges = brute.simple(records)
        assert n_records == len(records)
        assert (n_vertices, n_edges) == pytest.approx(
            (len(brute.neighbors(edges)), len(edges)), rel=0.04
        )


def test_dense_edge_list_export_round_trips(spark, odd_dir, tmp_path):
    exported = to_sorted_rows(
        preparation.export_dense_edge_list(spark, odd_dir, str(tmp_path))
    )
    original_ids = {
        dense_id: x
        for x, dense_id in to_sorted_rows(spark.read.parquet(f"{tmp_path}/numbers"))
    }
    assert {
        (original_ids[u], original_ids[v]) for u, v, _ in exported
    } == EDGE_CASE_EDGES
    totals_df = Graph.from_records(read_edge_list(spark, f"{tmp_path}/lines")).totals()
    assert to_sorted_rows(totals_df) == [
        (len(EDGE_CASE_EDGES), len(brute.triangles(EDGE_CASE_EDGES)))
    ]


def test_existing_output_is_not_overwritten(spark, odd_dir, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="already exists"):
        preparation.simple_edges(spark, odd_dir, str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"
