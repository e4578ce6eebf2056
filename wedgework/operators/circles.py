"""Metrics for the subgraphs induced by many overlapping vertex groups (circles)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wedgework.operators.clustering import triangles_per_vertex
from wedgework.operators.graph import Graph, single_graph
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import sum_by
from wedgework.plans.joins import skew_join


@single_graph
def measure_circles(graph: Graph, memberships: DataFrame) -> DataFrame:
    """Compute ``circle_id, n_members, n_edges, triangles, participation`` from ``circle_id, vertex_id`` rows.

    Avoids generating all member pairs: each member's short forward adjacency list is semi-joined against the
    circle's members. This keeps both very large circles and hubs that belong to many circles cheap.
    """
    distinct_memberships = store(
        memberships.select("circle_id", "vertex_id").distinct()
    )
    members = distinct_memberships.where("vertex_id IS NOT NULL")
    candidate_edges = skew_join(members.frame, graph.lists, ["vertex_id"]).selectExpr(
        "circle_id", "vertex_id AS earlier", "explode(later) AS vertex_id"
    )
    induced_edges = skew_join(
        candidate_edges, members, ["circle_id", "vertex_id"], "left_semi"
    ).selectExpr(
        "circle_id",
        "least(earlier, vertex_id) AS u",
        "greatest(earlier, vertex_id) AS v",
    )
    vertex_stats = triangles_per_vertex(
        Graph(store(induced_edges).frame, ["circle_id"])
    ).selectExpr("circle_id", "degree", "triangles", "int(triangles > 0) AS n_active")
    member_counts = distinct_memberships.frame.selectExpr(
        "circle_id", "int(vertex_id IS NOT NULL) AS n_members"
    )
    return sum_by(
        member_counts.unionByName(vertex_stats, allowMissingColumns=True), ["circle_id"]
    ).selectExpr(
        "circle_id",
        "n_members",
        "degree DIV 2 AS n_edges",
        "triangles DIV 3 AS triangles",
        "try_divide(n_active, n_members) AS participation",
    )
