"""Tests for propagating updates in the final peeling rounds without shuffling the whole graph."""

from itertools import pairwise

import pytest
from tests.compare import to_sorted_rows
from tests.tables import random_edges
from wedgework.plans.joins import prefilter_by_endpoints

EDGES = random_edges(range(22), 0.4, seed=5) + list(pairwise(range(21, 27)))


def test_prefilter_keeps_all_matching_rows_with_few_false_positives(spark):
    edges_df = spark.range(-5000, 5000).selectExpr("id AS u", "id + 1 AS v")
    candidates = to_sorted_rows(
        prefilter_by_endpoints(edges_df, spark.range(-5000, 5000, 100), ["u", "v"])
    )
    expected = {(u, u + 1) for u in range(-5000, 4999) if u % 100 in (0, 99)}
    assert (
        expected <= set(candidates)
        and len(set(candidates)) == len(candidates) < len(expected) + 5
    )
