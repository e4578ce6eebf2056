"""Tests for the ML models: held-out performance, label leakage and saved artifacts."""

import math

import numpy as np
import pytest

from tests import brute
from tests.compare import to_sorted_rows
from tests.tables import (
    EDGE_CASE_TABLES,
    frame,
    make_edges_df,
    read_rows,
    wheel_edges,
    write_tables,
)
from wedgework import Graph
from wedgework.jobs import models
from wedgework.learning.classifiers import score_accounts
from wedgework.learning.outliers import flag_outliers
from wedgework.learning.roles import assign_roles


def assert_beats_baselines(spark, scores, labels, baseline_scores, output_dir):
    assert all(
        held_out == (key % 5 == 0) and 0 <= score <= 1
        for key, held_out, score in scores
    )
    labeled = [
        (key, held_out, score)
        for key, held_out, score in scores
        if labels.get(key) is not None
    ]
    test_set = [(score, labels[key]) for key, held_out, score in labeled if held_out]
    base_rate = np.mean([labels[key] for key, held_out, _ in labeled if not held_out])
    mse = np.mean([(score - label) ** 2 for score, label in test_set])
    assert (
        brute.auc(test_set)
        > brute.auc(
            [
                (baseline_scores[key], labels[key])
                for key, held_out, _ in labeled
                if held_out
            ]
        )
        - 0.01
    )
    assert mse < np.mean([(base_rate - label) ** 2 for _, label in test_set])
    metrics = spark.read.parquet(f"{output_dir}/quality").first()
    assert (metrics.auc, metrics.mean_squared_error) == pytest.approx(
        (brute.auc(test_set), mse), abs=1e-3
    )


def test_fake_account_scores_beat_baselines_on_held_out_vertices(
    spark, medium_dir, tmp_path
):
    clustering = brute.local_clustering(
        brute.simple(read_rows(medium_dir, "graph_edges", "src", "dst"))
    )
    scores = to_sorted_rows(
        models.fake_account_scores(spark, medium_dir, str(tmp_path))
    )
    assert [row[0] for row in scores] == sorted(clustering)
    labels = dict(read_rows(medium_dir, "vertex_labels", "vertex_id", "is_fake"))
    assert_beats_baselines(
        spark, scores, labels, {x: -c for x, c in clustering.items()}, tmp_path
    )


def test_link_acceptance_scores_beat_baselines_on_held_out_pairs(
    spark, medium_dir, tmp_path
):
    neighbors = brute.neighbors(
        brute.simple(read_rows(medium_dir, "graph_edges", "src", "dst"))
    )
    pairs = read_rows(
        medium_dir, "candidate_pairs", "src", "dst", "pair_id", "accepted"
    )
    common_neighbor_counts = {
        key: len(neighbors.get(a, set()) & neighbors.get(b, set()))
        for a, b, key, _ in pairs
        if brute.simple([(a, b)])
    }
    scores = to_sorted_rows(
        models.link_acceptance_scores(spark, medium_dir, str(tmp_path))
    )
    assert [row[0] for row in scores] == sorted(common_neighbor_counts)
    assert_beats_baselines(
        spark,
        scores,
        {key: label for *_, key, label in pairs},
        common_neighbor_counts,
        tmp_path,
    )


@pytest.mark.parametrize(
    "job", [models.fake_account_scores, models.link_acceptance_scores]
)
def test_scores_ignore_held_out_labels_and_endpoint_order(
    spark, odd_dir, tmp_path, job
):
    def flip_if_held_out(key, label):
        return not label if key % 5 == 0 else label

    modified_tables = {
        "vertex_labels": [
            (x, flip_if_held_out(x, label))
            for x, label in EDGE_CASE_TABLES["vertex_labels"]
        ],
        "candidate_pairs": [
            (key, b, a, flip_if_held_out(key, label))
            for key, a, b, label in EDGE_CASE_TABLES["candidate_pairs"]
        ],
    }
    before = to_sorted_rows(job(spark, odd_dir))
    after = to_sorted_rows(
        job(spark, write_tables(tmp_path, EDGE_CASE_TABLES | modified_tables))
    )
    assert after == [
        (key, held_out, pytest.approx(score, abs=1e-9))
        for key, held_out, score in before
    ]


@pytest.mark.parametrize(
    "labels", [[], [(1, True), (2, True)], [(1, False), (2, None)]]
)
def test_insufficient_labels_still_give_valid_probabilities(spark, tmp_path, labels):
    labels_df = frame(spark, "vertex_id bigint, is_fake boolean", labels)
    scores = to_sorted_rows(
        score_accounts(
            Graph(make_edges_df(spark, wheel_edges(6))), labels_df, str(tmp_path)
        )
    )
    assert len(scores) == 7 and all(0 <= row[2] <= 1 for row in scores)


def test_regression_fits_mean_when_all_degrees_are_equal(spark, tmp_path):
    edges = [(1, 2), (2, 3), (1, 3), (4, 5), (5, 6), (6, 7), (4, 7)]
    result = to_sorted_rows(
        flag_outliers(Graph(make_edges_df(spark, edges)), str(tmp_path))
    )
    mean = 3 * math.log(2) / 7
    assert [row[3] for row in result] == pytest.approx(
        [2 / math.exp(mean)] * 3 + [1 / math.exp(mean)] * 4
    )
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/fit"))[0][
        :2
    ] == pytest.approx((0, mean))


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_roles_are_converged_kmeans_clusters(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    edges = brute.simple(read_rows(data_dir, "graph_edges", "src", "dst"))
    neighbors = brute.neighbors(edges)
    triangle_counts = brute.vertex_triangle_counts(edges)
    clustering = brute.local_clustering(edges)
    ids, roles, distances = zip(
        *to_sorted_rows(models.vertex_roles(spark, data_dir, str(tmp_path)))
    )
    assert list(ids) == sorted(neighbors) and set(roles) <= set(range(8))
    features = np.array(
        [
            (math.log(len(neighbors[x])), math.log1p(triangle_counts[x]), clustering[x])
            for x in ids
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def get_assigned_centroids(cluster_ids):
        return np.array(
            [
                features[cluster_ids == cluster_id].mean(axis=0)
                for cluster_id in cluster_ids
            ]
        )

    centroids = get_assigned_centroids(np.array(roles))
    assert distances == pytest.approx(
        np.linalg.norm(features - centroids, axis=1), abs=1e-9
    )
    min_distances = np.linalg.norm(
        features[:, None] - np.unique(centroids, axis=0), axis=2
    ).min(axis=1)
    assert np.mean(distances <= min_distances + 1e-9) >= 0.97
    assert (
        np.sum(np.square(distances))
        <= np.sum((features - get_assigned_centroids((features > 0) @ [1, 2, 4])) ** 2)
        + 1e-9
    )
    assert spark.read.parquet(f"{tmp_path}/centres").count() == len(set(roles))
    assert spark.read.parquet(f"{tmp_path}/scaling").count() == 1


def test_vertices_with_identical_features_share_one_role(spark, tmp_path):
    roles_df = assign_roles(
        Graph(make_edges_df(spark, [(1, 2), (2, 3), (1, 3)])), str(tmp_path)
    )
    assert to_sorted_rows(roles_df) == [(1, 0, 0.0), (2, 0, 0.0), (3, 0, 0.0)]
