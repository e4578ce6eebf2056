"""Test the estimators against brute-force results, each other, and their theoretical variance."""

import math
import statistics
from collections import Counter
from itertools import combinations

import pytest

from tests import brute
from tests.compare import to_sorted_rows
from tests.tables import EDGE_CASE_TABLES, frame, make_edges_df, random_edges, read_rows
from wedgework import (
    Graph,
    color_trials,
    partition_trials,
    seeded_draws,
    summarize_trials,
    undirected,
)
from wedgework.functions.coloring import MAX_PRIME
from wedgework.jobs import estimates
from wedgework.jobs.inputs import read_edge_pairs
from wedgework.operators.estimators import estimate_from_layout
from wedgework.operators.sweeps import ESTIMATORS, search_color_count, sweep_trials
from wedgework.plans.checkpoints import store

EDGE_CASE_EDGES = brute.simple(EDGE_CASE_TABLES["graph_edges"])


@pytest.fixture(scope="module")
def medium_edges(medium_dir):
    return brute.simple(read_rows(medium_dir, "graph_edges", "src", "dst"))


def collect_estimates(trials_df):
    return [
        estimate
        for _, estimate in to_sorted_rows(trials_df.select("trial", "estimate"))
    ]


def test_single_color_or_partition_gives_exact_count(spark, odd_dir):
    edges_df = read_edge_pairs(spark, odd_dir)
    expected = [len(brute.triangles(EDGE_CASE_EDGES))]
    assert collect_estimates(color_trials(edges_df, 1, seeded_draws(1))) == expected
    assert collect_estimates(partition_trials(edges_df, 1, 1)) == expected


def test_many_color_trials_with_large_prime_match_brute_force(spark):
    edges = random_edges(range(25), 0.6, seed=1)
    draws = seeded_draws(300, seed=9, prime=MAX_PRIME)
    trials_df = color_trials(make_edges_df(spark, edges), 5, draws, prime=MAX_PRIME)
    assert collect_estimates(trials_df) == [
        brute.color_estimate(edges, 5, draw, MAX_PRIME) for draw in draws
    ]


def test_edges_with_ids_congruent_modulo_prime_are_always_sampled(spark):
    edges_df = make_edges_df(spark, combinations([1, 8192, 16383], 2))
    assert collect_estimates(color_trials(edges_df, 8, seeded_draws(4))) == [64] * 4


def test_partition_trials_ignore_input_partitioning_direction_and_duplicates(
    spark, shuffled_joins
):
    records_df = frame(
        spark, "dst bigint, src bigint, shard int", EDGE_CASE_TABLES["graph_edges"] * 2
    ).repartition(5)
    expected = [
        brute.partition_estimate(EDGE_CASE_EDGES, 3, seed=6, trial=trial)
        for trial in range(3)
    ]
    assert (
        collect_estimates(partition_trials(undirected(records_df), 3, 3, seed=6))
        == expected
    )


def test_graph_or_trial_without_sampled_edges_estimates_zero(spark):
    edges_df = frame(spark, "g bigint, u bigint, v bigint", [(0, 1, 2)])
    trials_df = color_trials(
        edges_df, 8191, seeded_draws(2), ["g"], spark.range(2).toDF("g")
    )
    assert to_sorted_rows(trials_df) == [
        (g, trial, 0, 0, 0) for g in (0, 1) for trial in (0, 1)
    ]


def test_summary_uses_exact_median_and_floored_mean(spark):
    trials_df = frame(spark, "estimate bigint", [(0,), (4,), (8,), (43,)])
    assert to_sorted_rows(summarize_trials(trials_df)) == [(0, 43, 6.0, 13)]


def test_sweep_matches_individual_estimators(spark):
    edges = random_edges(range(30), 0.6, seed=2)
    settings = [(1, 1), (2, 4), (3, 2), (2, 1)]
    exact, expected = len(brute.triangles(edges)), []
    for c, r in settings:
        for draw in seeded_draws(r, seed=3):
            expected.append(
                (
                    exact,
                    draw.trial,
                    "NodeColors",
                    c,
                    r,
                    brute.color_estimate(edges, c, draw),
                )
            )
            partition_estimate = brute.partition_estimate(edges, c, 3, draw.trial)
            expected.append(
                (exact, draw.trial, "SparkPartitions", c, r, partition_estimate)
            )
    assert to_sorted_rows(
        sweep_trials(Graph(make_edges_df(spark, edges)), settings, seed=3)
    ) == sorted(expected)


def test_search_falls_back_to_one_color_when_samples_are_too_small(spark):
    attempts = to_sorted_rows(
        search_color_count(
            make_edges_df(spark, combinations(range(4), 2)),
            seeded_draws(1)[0],
            most_colors=8,
        )
    )
    assert [(row[0], row[-1]) for row in attempts] == [
        (1, True),
        (2, False),
        (4, False),
        (8, False),
    ]
    assert attempts[0] == (1, 6, 4, 4, True)


def test_run_summary(spark, odd_dir):
    color_estimates = [
        brute.color_estimate(EDGE_CASE_EDGES, 3, draw) for draw in seeded_draws(4)
    ]
    stats = (
        sum(color_estimates) // 4,
        statistics.median(color_estimates),
        brute.partition_estimate(EDGE_CASE_EDGES, 3),
    )
    assert to_sorted_rows(estimates.run_summary(spark, odd_dir, 3, 4)) == [
        (3, 4, len(EDGE_CASE_TABLES["graph_edges"]), *stats)
    ]


def test_accuracy_sweep(spark, odd_dir):
    exact = len(brute.triangles(EDGE_CASE_EDGES))
    result = to_sorted_rows(estimates.estimator_accuracy_sweep(spark, odd_dir))
    assert len(result) == 8
    for method, c, r, *stats in result:
        if method == "NodeColors":
            trials = [
                brute.color_estimate(EDGE_CASE_EDGES, c, draw)
                for draw in seeded_draws(r)
            ]
        else:
            trials = [
                brute.partition_estimate(EDGE_CASE_EDGES, c, trial=trial)
                for trial in range(r)
            ]
        median = statistics.median(trials)
        assert stats == [
            exact,
            min(trials),
            max(trials),
            median,
            sum(trials) // r,
            (median - exact) / exact,
        ]


@pytest.mark.parametrize(
    "job", [estimates.random_partition_estimate, estimates.round_robin_estimate]
)
def test_partition_estimates_are_within_six_standard_deviations(
    spark, medium_dir, medium_edges, job
):
    n_edges = len(medium_edges)
    exact = len(brute.triangles(medium_edges))
    partition_ids, sizes, triangle_counts, estimate = zip(
        *to_sorted_rows(job(spark, medium_dir))
    )
    assert (
        partition_ids == (0, 1, 2, 3)
        and sum(sizes) == n_edges
        and set(estimate) == {16 * sum(triangle_counts)}
    )
    assert all(abs(size - n_edges / 4) <= 3 * math.sqrt(n_edges) for size in sizes)
    assert abs(estimate[0] - exact) <= 6 * math.sqrt(15 * exact)


def test_round_robin_partitions_are_balanced(spark, odd_dir):
    sizes = [
        row[1] for row in to_sorted_rows(estimates.round_robin_estimate(spark, odd_dir))
    ]
    assert sum(sizes) == len(EDGE_CASE_EDGES) and max(sizes) - min(sizes) <= 1


def test_input_partition_estimate_counts_empty_partitions(spark):
    records = [
        (0, 1, 2),
        (0, 2, 1),
        (0, 2, 3),
        (0, 3, 1),
        (0, 4, 4),
        (2, 1, 2),
        (2, None, 2),
    ]
    partitioned_df = frame(
        spark, "part_no int, src bigint, dst bigint", records
    ).repartitionById(5, "part_no")
    expected = [
        (0, 1, 2, 2, 1, 25),
        (0, 1, 3, 1, 1, 25),
        (0, 2, 3, 1, 1, 25),
        (2, 1, 2, 1, 0, 25),
    ]
    assert (
        to_sorted_rows(estimates.own_partition_estimate(spark, records=partitioned_df))
        == expected
    )


def test_edge_table_partitions_account_for_every_record(spark, odd_dir, shuffled_joins):
    result = to_sorted_rows(estimates.own_partition_estimate(spark, odd_dir))
    edge_counts = Counter()
    triangle_counts = [
        len(brute.triangles([row[1:3] for row in result if row[0] == partition]))
        for partition in range(4)
    ]
    for partition, u, v, n, n_triangles, estimate in result:
        edge_counts[u, v] += n
        assert (n_triangles, estimate) == (
            triangle_counts[partition],
            16 * sum(triangle_counts),
        )
    assert edge_counts == Counter(
        edge
        for record in EDGE_CASE_TABLES["graph_edges"]
        for edge in brute.simple([record])
    )
    assert all(
        0.2
        < sum(row[3] for row in result if row[0] == partition) / edge_counts.total()
        < 0.3
        for partition in range(4)
    )


def test_sweep_accepts_custom_estimators_and_counts_missing_trials_as_zero(
    spark, odd_dir
):
    def stub_estimator(edges_df, n_colors, n_trials, seed):
        return frame(spark, "estimate bigint", [(7 * n_colors,)] * 2)

    methods = {"it's mine": stub_estimator, "parts": ESTIMATORS["SparkPartitions"]}
    mean_estimate = (
        sum(
            brute.partition_estimate(EDGE_CASE_EDGES, 2, trial=trial)
            for trial in range(3)
        )
        // 3
    )
    sweep_df = estimates.chosen_estimator_sweep(spark, odd_dir, methods, [(2, 3)])
    assert to_sorted_rows(sweep_df) == [
        ("it's mine", 2, 3, 9),
        ("parts", 2, 3, mean_estimate),
    ]
    for args in ([methods, [(0, 1)]], [methods, [(1, 0)]], [["Unknown"]]):
        with pytest.raises(ValueError):
            estimates.chosen_estimator_sweep(spark, odd_dir, *args)


def test_repeated_partition_estimates(spark, odd_dir):
    expected = [
        brute.partition_estimate(EDGE_CASE_EDGES, 4, trial=trial) for trial in range(5)
    ]
    assert (
        collect_estimates(estimates.repeated_partition_estimates(spark, odd_dir))
        == expected
    )


def test_edge_sampling(spark, medium_dir, medium_edges):
    support_histogram = Counter(brute.edge_supports(medium_edges).values())
    exact = (
        sum(support * n_edges for support, n_edges in support_histogram.items()) // 3
    )
    n_edge_sharing_pairs = sum(
        math.comb(support, 2) * n_edges
        for support, n_edges in support_histogram.items()
    )
    result = to_sorted_rows(estimates.edge_sampling_estimate(spark, medium_dir))
    assert len(result) == 5
    for trial, n_sampled, n_triangles, estimate in result:
        sampled_edges = [
            edge for edge in medium_edges if brute.bucket(edge, 4, trial=trial) == 0
        ]
        assert (n_sampled, n_triangles, estimate) == (
            len(sampled_edges),
            len(brute.triangles(sampled_edges)),
            64 * n_triangles,
        )
        assert abs(estimate - exact) <= 6 * math.sqrt(
            63 * exact + 6 * n_edge_sharing_pairs
        )


def test_input_partitions_are_deduplicated_only_after_shuffle(
    spark, monkeypatch, capsys
):
    stored_dfs = []
    monkeypatch.setattr(
        "wedgework.operators.estimators.store",
        lambda df: stored_dfs.append(df) or store(df),
    )
    records_df = spark.range(0, 30_000, 1, 2).selectExpr("id AS src", "id + 1 AS dst")
    assert estimates.own_partition_estimate(spark, records=records_df).count() == 30_000
    stored_dfs[0].explain()
    after_shuffle, _, before_shuffle = capsys.readouterr().out.partition("Exchange")
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle
