"""Per-vertex and per-edge triangle counts, and the cohesion metrics derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.coloring import Draw
from wedgework.functions.measures import local_clustering, pair_count
from wedgework.operators.estimators import color_sample, explode_surviving_trials
from wedgework.operators.graph import Graph, symmetrize_edges, single_graph
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate, sum_by
from wedgework.plans.ordering import top_ranked


def triangles_per_vertex(graph: Graph) -> DataFrame:
    """Return ``by..., vertex_id, degree, triangles`` for every vertex."""
    return sum_by(_vertex_contributions(graph), [*graph.by, "vertex_id"])


def _vertex_contributions(graph: Graph) -> DataFrame:
    # Both endpoints belong to every triangle found at an edge; each closing vertex belongs to exactly one.
    vertices = graph.fans().selectExpr(
        "*", "posexplode(concat(array(a, b), closers)) AS (place, vertex_id)"
    )
    return vertices.selectExpr(
        *graph.by,
        "vertex_id",
        "int(place < 2) AS degree",
        "if(place < 2, size(closers), 1) AS triangles",
    )


def triangles_per_edge(
    graph: Graph, forward: bool = False, bridges: bool = True
) -> DataFrame:
    """Return ``by..., u, v, support`` per edge, where ``support`` is the number of triangles containing it.

    ``u`` is the smaller ID, or first in vertex order if ``forward``. ``bridges`` includes edges with zero support.
    """
    supports = sum_by(graph.sides(bridges), [*graph.by, "u", "v"])
    return (
        supports
        if forward
        else supports.selectExpr(
            *graph.by, "least(u, v) AS u", "greatest(u, v) AS v", "support"
        )
    )


def clustering_coefficients(graph: Graph) -> DataFrame:
    """Return ``vertex_id, degree, triangles, clustering`` for every vertex."""
    return triangles_per_vertex(graph).selectExpr(
        "*", f"{local_clustering()} AS clustering"
    )


@single_graph
def transitivity(graph: Graph) -> DataFrame:
    """Return one row with the graph's size, fraction of closed wedges, and mean local clustering coefficient."""
    totals = aggregate(
        clustering_coefficients(graph),
        [],
        n_vertices="count(1)",
        n_edges="nvl(sum(degree), 0) DIV 2",
        triangles="nvl(sum(triangles), 0) DIV 3",
        wedges=f"nvl(sum({pair_count('degree')}), 0)",
        mean_clustering="avg(clustering)",
    )
    return totals.selectExpr(
        "* EXCEPT (mean_clustering)",
        "try_divide(3 * triangles, wedges) AS transitivity",
        "mean_clustering",
    )


@single_graph
def degree_spectrum(graph: Graph) -> DataFrame:
    """Return ``degree, n_vertices, n_without, corners, mean_clustering`` for each distinct degree."""
    return aggregate(
        clustering_coefficients(graph),
        ["degree"],
        n_vertices="count(1)",
        n_without="count_if(triangles = 0)",
        corners="sum(triangles)",
        mean_clustering="avg(clustering)",
    )


@single_graph
def tie_strengths(graph: Graph) -> DataFrame:
    """Return ``u, v, support, overlap``: each edge's common neighbor count and Jaccard neighborhood overlap."""
    edges = graph.with_degree(triangles_per_edge(graph), "u", "v")
    overlap_expr = "if(support = 0, 0D, support / (u_degree + v_degree - 2 - support))"
    return edges.selectExpr("u", "v", "support", f"{overlap_expr} AS overlap")


@single_graph
def most_triangles(graph: Graph, n: int) -> DataFrame:
    """Return the top ``n`` vertices by triangle count, each with its ``share`` of all triangles."""
    vertices = store(
        triangles_per_vertex(graph).where("triangles > 0"),
        total="nvl(sum(triangles), 0) DIV 3",
    )
    top_vertices = top_ranked(vertices.frame, n, F.desc("triangles"), "vertex_id")
    return top_vertices.selectExpr(
        "*", f"try_divide(triangles, {vertices.metrics['total']}L) AS share"
    )


@single_graph
def ego_conductance(graph: Graph) -> DataFrame:
    """Return ``vertex_id, n_members, inner_edges, cut_edges, conductance`` for each vertex's ego network.

    The degree sum counts internal edges twice and cut edges once, so ego networks are never materialized
    (Gleich and Seshadhri 2012).
    """
    volumes = graph.with_degree(graph.arcs(), "neighbor").selectExpr(
        "vertex_id", "neighbor_degree + 1 AS volume"
    )
    ego_totals = sum_by(
        _vertex_contributions(graph).unionByName(volumes, allowMissingColumns=True),
        ["vertex_id"],
    )
    return ego_totals.selectExpr(
        "vertex_id",
        "degree + 1 AS n_members",
        "degree + triangles AS inner_edges",
        "volume - 2 * inner_edges AS cut_edges",
        f"try_divide(cut_edges, least(volume, {2 * graph.n_edges}L - volume)) AS conductance",
    )


@single_graph
def remove_hubs(graph: Graph, n: int) -> DataFrame:
    """Return the remaining edge and triangle counts as the ``n`` highest-degree vertices are removed in order.

    An edge or triangle is lost as soon as any of its vertices is removed, so one pass covers all ``n`` steps.
    """
    hubs = store(
        top_ranked(graph.degrees.frame, n, F.desc("degree"), "vertex_id")
    ).frame
    motifs = graph.edges_and_triangles()
    for vertex_col in "uvw":
        ranks = hubs.selectExpr(
            f"vertex_id AS {vertex_col}", f"rank_no AS {vertex_col}_rank"
        )
        motifs = motifs.join(F.broadcast(ranks), vertex_col, "left")
    # Edges and triangles that contain no hub are assigned to step n + 1.
    removals = motifs.selectExpr(
        f"least(u_rank, v_rank, w_rank, {n + 1}L) AS rank_no", "n_edges", "triangles"
    )
    steps = sum_by(removals, ["rank_no"], hubs.select("rank_no")).selectExpr(
        "rank_no",
        "sum(n_edges) OVER (ORDER BY rank_no DESC) - n_edges AS edges_left",
        "sum(triangles) OVER (ORDER BY rank_no DESC) - triangles AS triangles_left",
        "triangles AS triangles_lost",
    )
    return F.broadcast(hubs).join(steps, "rank_no")


def estimate_per_vertex(
    pairs: DataFrame, n_colors: int, draws: Sequence[Draw]
) -> DataFrame:
    """Return ``vertex_id, degree, sampled, estimate``: per-vertex triangle estimates averaged over coloring trials."""
    triangles = explode_surviving_trials(
        Graph(color_sample(pairs, n_colors, draws)).triangles(), n_colors, draws
    )
    sampled = triangles.selectExpr(
        "explode(array(u, v, w)) AS vertex_id", "0 AS degree", "1 AS sampled"
    )
    endpoints = symmetrize_edges(pairs.select("u", "v").distinct()).selectExpr(
        "vertex_id", "1 AS degree", "0 AS sampled"
    )
    counts = sum_by(endpoints.unionByName(sampled), ["vertex_id"])
    return counts.selectExpr("*", f"sampled * {n_colors**2} / {len(draws)} AS estimate")
