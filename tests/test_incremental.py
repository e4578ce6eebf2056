"""Tests for incrementally applying a batch of edge changes to a stored graph."""

from tests import brute
from tests.compare import to_sorted_rows
from tests.settings import spark_setting
from tests.shuffles import shuffled
from tests.tables import MONDAY, frame, make_edges_df, wheel_edges
from wedgework.operators.incremental import (
    BatchEffect,
    as_starting_edges,
    find_affected_edges,
)

INITIAL_EDGES = brute.simple(wheel_edges(2000) + [(-1, x) for x in range(1, 300)])


def batch(spark, added, removed):
    changes = [
        (*edge, MONDAY, i, edge in added) for i, edge in enumerate([*added, *removed])
    ]
    return frame(
        spark,
        "u bigint, v bigint, changed_at timestamp, change_id bigint, present boolean",
        changes,
    )


def test_change_at_hub_does_not_affect_unrelated_edges(spark, shuffled_joins):
    affected_df = find_affected_edges(
        as_starting_edges(make_edges_df(spark, INITIAL_EDGES)),
        batch(spark, [], [(0, 1000)]),
    )
    assert to_sorted_rows(affected_df.select("u", "v")) == [
        (0, 999),
        (0, 1000),
        (0, 1001),
        (999, 1000),
        (1000, 1001),
    ]


def test_triangle_deltas_around_and_between_hubs(spark, shuffled_joins):
    added = [(-1, 0), (0, 5000), (0, 5001), (5000, 5001), (7, 9), (1, 2)]
    removed = [(0, 50), (60, 61), (3, 77)]
    before = brute.triangles(INITIAL_EDGES)
    after = brute.triangles(INITIAL_EDGES.union(added).difference(removed))
    effect = BatchEffect(
        as_starting_edges(make_edges_df(spark, INITIAL_EDGES)),
        batch(spark, added, removed),
    )
    assert to_sorted_rows(effect.triangles()) == sorted(
        (*t, 1 if t in after else -1) for t in before ^ after
    )


def test_large_batch_finds_affected_edges_without_shuffling_graph(spark):
    stored_edges = as_starting_edges(
        spark.range(200_000).selectExpr("id AS u", "id + 1 AS v")
    )
    changes_df = batch(spark, [(x, x + 2) for x in range(0, 200_000, 1000)], [])
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), shuffled(
        spark
    ) as shuffle_metrics:
        triangle_deltas = to_sorted_rows(
            BatchEffect(stored_edges, changes_df).triangles()
        )
    assert triangle_deltas == [(x, x + 1, x + 2, 1) for x in range(0, 200_000, 1000)]
    assert shuffle_metrics.n_bytes < 2 * 200_000
