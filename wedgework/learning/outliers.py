"""Outlier detection using the power law between degree and triangle count (Akoglu, McGlohon and Faloutsos 2010)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wedgework.operators.clustering import triangles_per_vertex
from wedgework.operators.graph import Graph, single_graph
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate
from wedgework.sources.tables import write_table

# An RMSE below this threshold indicates a perfect fit whose residuals are only rounding error.
PERFECT_FIT_TOLERANCE = 1e-6


@single_graph
def flag_outliers(graph: Graph, folder: str, n_deviations: float = 2.0) -> DataFrame:
    """Flag vertices whose triangle count is unusual for their degree.

    Returns ``vertex_id, degree, triangles, ratio, verdict`` for vertices of degree 2 or more.

    A least-squares regression predicts ``ln(1 + triangles)`` from ``ln(degree)``; ``ratio`` is actual over
    predicted ``1 + triangles``. Vertices more than ``n_deviations`` times the RMSE above the line are
    ``clique_like``, and those equally far below are ``star_like``. The ``slope``, ``intercept`` and RMSE
    (``spread``) are saved under ``folder``.
    """
    x, y = "ln(degree)", "log1p(triangles)"
    vertices = store(
        triangles_per_vertex(graph).where("degree > 1"),
        slope=f"if(min(degree) < max(degree), try_divide(covar_pop({y}, {x}), var_pop({x})), 0D)",
        mean_x=f"nvl(avg({x}), 0D)",
        mean_y=f"nvl(avg({y}), 0D)",
    )
    slope = vertices.metrics["slope"]
    intercept = vertices.metrics["mean_y"] - slope * vertices.metrics["mean_x"]
    residuals = vertices.frame.selectExpr(
        "*", f"{y} - ({intercept}D + {slope}D * {x}) AS residual"
    )
    rmse_expr = "nvl(sqrt(avg(residual * residual)), 0D)"
    fit_summary = aggregate(
        residuals, [], slope=f"{slope}D", intercept=f"{intercept}D", spread=rmse_expr
    )
    rmse = write_table(fit_summary, f"{folder}/fit").first().spread
    verdict_expr = f"""CASE
        WHEN {rmse < PERFECT_FIT_TOLERANCE} OR abs(residual) <= {n_deviations * rmse}D THEN 'usual'
        WHEN residual > 0 THEN 'clique_like'
        ELSE 'star_like'
    END AS verdict"""
    return residuals.selectExpr(
        "vertex_id", "degree", "triangles", "exp(residual) AS ratio", verdict_expr
    )
