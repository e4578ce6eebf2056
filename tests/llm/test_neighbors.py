"""Tests comparing nearest neighbor search with brute force."""

import math

import numpy as np
import pytest

from tests.compare import to_sorted_rows
from tests.tables import read_rows
from wedgework.llm import queries
from wedgework.llm.neighbors import SearchSettings, nearest_neighbors


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return df.selectExpr("*", "1 AS leaf", "2 AS score")


def brute_force_top_k(rows, query_ids, k):
    vectors, top_k = dict(rows), []
    for query_id in query_ids:
        scored = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        )
        top_k += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return top_k


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_recall_and_exact_scores_on_dataset_embeddings(spark, medium_dir):
    rows = read_rows(medium_dir, "embeddings", "vec_id", "embedding")
    query_ids = sorted(vec_id for vec_id, _ in rows if vec_id % 20 == 0)
    actual = to_sorted_rows(queries.embedding_neighbors(spark, medium_dir))
    expected = brute_force_top_k(rows, query_ids, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    scores = {
        (row[0], row[2]): row[3]
        for row in brute_force_top_k(rows, query_ids, len(rows))
    }
    assert all(
        row[3] == pytest.approx(scores[row[0], row[2]], abs=1e-14) for row in actual
    )


def test_clustered_vectors_with_varying_norms_probe_few_leaves(spark):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(40, 12)) * rng.uniform(0.5, 2, (40, 1))
    rows = list(
        enumerate(
            (
                centers[rng.integers(40, size=6000)] + rng.normal(0, 0.2, (6000, 12))
            ).tolist()
        )
    )
    df = make_vectors_df(spark, rows)
    settings = SearchSettings(
        k=10, branching=4, sample_rows=3000, calibration_queries=50
    )
    actual = to_sorted_rows(
        nearest_neighbors(df, df.where("vec_id % 40 = 0"), settings)
    )
    assert (
        recall(actual, brute_force_top_k(rows, range(0, 6000, 40), 10)) >= 0.9
        and actual[0][4] <= 25
    )


def test_breaks_ties_among_many_duplicates_by_smallest_id(spark):
    noise_vectors = np.random.default_rng(1).normal(0, 0.1, (600, 5)).tolist()
    rows = [
        (n, [0.3, 0.7, 0.1, 0.9, 1.1] if n % 3 == 0 else noise_vectors[n])
        for n in range(600)
    ]
    df = make_vectors_df(spark, rows)
    actual = to_sorted_rows(
        nearest_neighbors(
            df, df.where("vec_id < 8"), SearchSettings(k=5, target_recall=1)
        )
    )
    assert [row[:3] for row in actual] == [
        row[:3] for row in brute_force_top_k(rows, range(8), 5)
    ]


def test_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 2.0]),
        (2, [0.0, -3.0]),
        (3, [-1.0]),
        (-4, [0.5, 0.5, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    df = make_vectors_df(
        spark,
        [
            *valid_rows,
            valid_rows[1],
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 1.0]),
        ],
    )
    assert [
        row[:4] for row in to_sorted_rows(nearest_neighbors(df, df))
    ] == brute_force_top_k(valid_rows, [-4, 0, 1, 2, 3], 20)


@pytest.mark.parametrize("listed", [[], [(0, [1.0])]])
def test_no_candidates(spark, listed):
    assert (
        to_sorted_rows(
            nearest_neighbors(
                make_vectors_df(spark, listed), make_vectors_df(spark, listed)
            )
        )
        == []
    )
