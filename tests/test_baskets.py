"""Tests for basket co-occurrence graphs, with and without giant baskets."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests import brute
from tests.compare import to_sorted_rows
from tests.tables import frame
from wedgework import seeded_draws
from wedgework.operators import baskets
from wedgework.operators.baskets import build_basket_edges, count_basket_triangles

DRAW = seeded_draws(1)[0]
LINES_SCHEMA = "basket bigint, line int, item bigint"


@pytest.mark.parametrize("block_size", [4, 256])
def test_edges_are_independent_of_block_size(spark, block_size):
    items = [(1, item % 3, item) for item in range(1, 30)] + [
        (1, None, 0),
        (2, 1, 50),
        (2, 1, 51),
        (2, 2, 52),
    ]
    expected = [
        (p[0], p[2], q[2])
        for p in items
        for q in items
        if p[0] == q[0] and p[1] != q[1] and p[2] < q[2]
    ]
    assert to_sorted_rows(
        build_basket_edges(frame(spark, LINES_SCHEMA, items), block_size)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "giants, giant_size",
    [
        ([(60, 3)], 15),
        ([(70, 25), (50, 2), (40, 1000), (30, 4)], 15),
        ([(40, 1), (45, 15)], 15),
        ([(60, 30), (55, 25), (50, 30), (50, 12), (20, 5)], 33),
    ],
)
def test_giant_basket_counts_match_brute_force(spark, giants, giant_size):
    rng = random.Random(len(giants))
    basket_specs = giants + [(rng.randint(1, 6), 4) for _ in range(150)]
    lines = [
        (basket, rng.randrange(n_lines), rng.randrange(-20, 80))
        for basket, (size, n_lines) in enumerate(basket_specs)
        for _ in range(size)
    ]
    edges = brute.simple(
        (p[2], q[2]) for p in lines for q in lines if p[0] == q[0] and p[1] != q[1]
    )
    lines_df = frame(spark, LINES_SCHEMA, [*lines, (0, None, 99), (0, 1, None)])
    counts_df = count_basket_triangles(
        lines_df, 3, DRAW, giant_size=giant_size, tile_kinds=20
    )
    assert to_sorted_rows(counts_df) == [
        (len(edges), len(brute.triangles(edges)), brute.color_estimate(edges, 3, DRAW))
    ]


def test_giant_basket_is_counted_without_enumerating_pairs(spark, shuffled_joins):
    n = 200_000
    lines_df = spark.range(n).selectExpr(
        "7L AS basket", "int(id) AS line", "id AS item"
    )
    color_counts = Counter(brute.color(x, 4, DRAW) for x in range(n))
    estimate = 16 * sum(math.comb(size, 3) for size in color_counts.values())
    assert to_sorted_rows(count_basket_triangles(lines_df, 4, DRAW)) == [
        (math.comb(n, 2), math.comb(n, 3), estimate)
    ]


def test_overlapping_giant_baskets_match_dense_matrix_product(spark):
    n_items, rng = 5_000, random.Random(0)
    basket_items = [rng.sample(range(n_items), 3_000) for _ in range(10)]
    adjacency = np.zeros((n_items, n_items), np.float32)
    for items in basket_items:
        adjacency[np.ix_(items, items)] = 1
    np.fill_diagonal(adjacency, 0)
    lines_df = frame(
        spark,
        LINES_SCHEMA,
        [
            (basket, *line)
            for basket, items in enumerate(basket_items)
            for line in enumerate(items)
        ],
    )
    expected = (
        adjacency.sum(dtype=float) / 2,
        (adjacency @ adjacency * adjacency).sum(dtype=float) / 6,
    )
    assert to_sorted_rows(count_basket_triangles(lines_df, 4, DRAW))[0][:2] == expected


def test_giant_baskets_fall_back_to_enumeration_when_cheaper(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PRODUCTS_PER_TRIANGLE", 0)
    lines_df = frame(spark, LINES_SCHEMA, [(0, item, item) for item in range(10)])
    assert to_sorted_rows(count_basket_triangles(lines_df, 1, DRAW, giant_size=4)) == [
        (45, 120, 120)
    ]
