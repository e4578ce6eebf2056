"""Structural roles: k-means on each vertex's degree, triangle count and clustering coefficient."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from wedgework.functions.measures import local_clustering
from wedgework.operators.clustering import triangles_per_vertex
from wedgework.operators.graph import Graph, single_graph
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate, single_row_frame
from wedgework.sources.tables import write_table

FEATURES = {
    "log_degree": "ln(degree)",
    "log_triangles": "log1p(triangles)",
    "clustering": local_clustering(),
}


@single_graph
def assign_roles(graph: Graph, folder: str, unsettled_share: float = 0.01) -> DataFrame:
    """Cluster the vertices into at most eight structural roles.

    Returns ``vertex_id, role_no, distance``, where ``distance`` is measured to the assigned centroid.

    Features are standardised and the clusters are initialised from the eight combinations of their signs, so no
    seed is needed and the result is never worse than that initial grouping. Lloyd's algorithm iterates until at
    most ``unsettled_share`` of the vertices would be reassigned. It runs on the distinct ``(degree, triangles)``
    pairs weighted by vertex count, which greatly reduces the row count. The ``centres`` and ``scaling`` tables
    are saved under ``folder``.
    """
    scaling_aggs = {}
    for name, expr in FEATURES.items():
        scaling_aggs[f"{name}_mean"] = (
            f"nvl(if(min({expr}) = max({expr}), min({expr}), avg({expr})), 0D)"
        )
        scaling_aggs[f"{name}_scale"] = (
            f"if(min({expr}) < max({expr}), stddev_pop({expr}), 1D)"
        )
    vertices = store(triangles_per_vertex(graph), **scaling_aggs)
    scaling = vertices.metrics
    z_scores = [
        f"({expr} - {scaling[f'{n}_mean']}D) / {scaling[f'{n}_scale']}D AS {n}"
        for n, expr in FEATURES.items()
    ]
    points = store(
        aggregate(vertices.frame, ["degree", "triangles"], n="count(1)").selectExpr(
            "n", *z_scores
        )
    ).frame

    role_expr = " + ".join(
        f"if({name} > 0, {2**i}L, 0L)" for i, name in enumerate(FEATURES)
    )
    centroids = _compute_centroids(points, role_expr, role_expr).collect()
    while centroids:
        new_role_expr = _nearest_centroid_sql(centroids)
        new_centroids = _compute_centroids(points, new_role_expr, role_expr).collect()
        if (
            sum(centroid.n_joined for centroid in new_centroids)
            <= unsettled_share * vertices.n_rows
        ):
            break
        role_expr, centroids = new_role_expr, new_centroids

    write_table(
        _compute_centroids(points, role_expr, role_expr).drop("n_joined"),
        f"{folder}/centres",
    )
    scaling_literals = (f"{value}D AS {name}" for name, value in scaling.items())
    write_table(
        single_row_frame(graph.spark).selectExpr(*scaling_literals), f"{folder}/scaling"
    )
    distance_cases = "".join(
        f"WHEN {centroid.role_no} THEN {_squared_distance_sql(centroid)} "
        for centroid in centroids
    )
    return (
        vertices.frame.selectExpr("vertex_id", *z_scores)
        .selectExpr("*", f"{role_expr} AS role_no")
        .selectExpr(
            "vertex_id",
            "role_no",
            f"sqrt(CASE role_no {distance_cases or 'WHEN 0 THEN 0D'} END) AS distance",
        )
    )


def _compute_centroids(
    points: DataFrame, role_expr: str, previous_role_expr: str
) -> DataFrame:
    """Compute each role's centroid, vertex count and number of newly assigned vertices (at most eight rows)."""
    return aggregate(
        points.selectExpr(
            "*", f"{role_expr} AS role_no", f"{previous_role_expr} AS earlier"
        ),
        ["role_no"],
        **{name: f"sum({name} * n) / sum(n)" for name in FEATURES},
        n_vertices="sum(n)",
        n_joined="sum(if(role_no = earlier, 0, n))",
    )


def _squared_distance_sql(centroid: Row) -> str:
    return " + ".join(f"pow({name} - {centroid[name]}D, 2)" for name in FEATURES)


def _nearest_centroid_sql(centroids: Sequence[Row]) -> str:
    candidates = ", ".join(
        f"struct({_squared_distance_sql(c)} AS distance, {c.role_no}L AS role_no)"
        for c in centroids
    )
    return f"array_min(array({candidates})).role_no"
