"""Jobs that compute exact triangle counts and triangle-based metrics for vertices, edges, pairs and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.functions.coloring import seeded_draws
from wedgework.functions.hashing import DEFAULT_SEED
from wedgework.jobs.inputs import load_graph
from wedgework.operators import closure, clustering, motifs
from wedgework.operators.baskets import count_basket_triangles
from wedgework.operators.circles import measure_circles
from wedgework.operators.edges import ordered_wedges
from wedgework.sources.folders import new_folder
from wedgework.sources.tables import read_table, write_table


def exact_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles in ``graph_edges``.

    Returns one row. Edge direction, duplicates, self-loops and records with a null endpoint are ignored.
    """
    return load_graph(spark, data_dir).totals().select("triangles")


def triangle_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each triangle once, as ``u < v < w``."""
    return write_table(
        load_graph(spark, data_dir).triangles(),
        output_dir or new_folder(spark, "triangles"),
    )


def ordered_wedge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ordered wedges (two-edge paths with ascending ids) centred on each vertex, and how many are closed.

    Returns ``vertex_id, n_lower, n_higher, wedges, closed``; ``closed`` sums to the triangle count.
    """
    return ordered_wedges(load_graph(spark, data_dir))


def vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's degree, triangle count and local clustering coefficient.

    ``clustering`` is the fraction of neighbour pairs that are adjacent, or 0 for a vertex of degree 1.
    """
    return clustering.clustering_coefficients(load_graph(spark, data_dir))


def graph_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph's transitivity and average clustering coefficient.

    Returns one row. ``transitivity`` weights wedges equally, so hubs dominate; ``mean_clustering`` weights
    vertices equally.
    """
    return clustering.transitivity(load_graph(spark, data_dir))


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's tie strength from the number of triangles that contain it.

    Returns ``u, v, support, overlap``. An edge with zero support is a local bridge.
    """
    return clustering.tie_strengths(load_graph(spark, data_dir))


def top_triangle_vertices(
    spark: SparkSession, data_dir: str, n: int = 100
) -> DataFrame:
    """Return the top ``n`` vertices by triangle count.

    Ties are broken by the smaller id. ``share`` is the fraction of all triangles that contain the vertex.
    """
    return clustering.most_triangles(load_graph(spark, data_dir), n)


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution, with triangle and clustering statistics for each degree.

    Returns one row per ``degree``: the vertex count, the number of vertices in no triangle, and the sum of the
    per-vertex triangle counts as ``corners``.
    """
    return clustering.degree_spectrum(load_graph(spark, data_dir))


def ego_network_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conductance of each vertex's ego network, to find seeds for community detection.

    A low ``conductance`` means that few edges of the vertex and its neighbours leave the ego network.
    """
    return clustering.ego_conductance(load_graph(spark, data_dir))


def hub_removal_impact(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Count the edges and triangles that remain as the highest-degree vertices are removed one at a time.

    Returns one row per removed vertex, ranked by initial degree; ties are broken by the smaller id.
    """
    return clustering.remove_hubs(load_graph(spark, data_dir), n)


def directed_triangle_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles by their pattern of edge directions.

    Returns seven rows. ``cycle`` and ``transitive`` have no mutual pair. With one mutual pair, the third vertex
    has edges to the pair (``mutual_in``), from it (``mutual_out``) or one of each (``mutual_chain``). The
    remaining patterns are ``two_mutual`` and ``all_mutual``.
    """
    return motifs.direction_census(read_table(spark, data_dir, "graph_edges"))


def heaviest_triangles(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` triangles by minimum edge weight.

    An edge's weight is its record count. Rows are ranked by ``min_weight``, then ``total_weight``, then ids.
    """
    return motifs.top_triangles_by_multiplicity(
        read_table(spark, data_dir, "graph_edges"), n
    )


def four_clique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 4-cliques that contain each vertex.

    Returns ``vertex_id, cliques`` for vertices in at least one 4-clique.
    """
    return motifs.four_cliques_per_vertex(load_graph(spark, data_dir))


def circle_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges and triangles within each circle in ``circle_members``.

    ``participation`` measures cohesion as the fraction of members that belong to a triangle within the circle.
    """
    return measure_circles(
        load_graph(spark, data_dir), read_table(spark, data_dir, "circle_members")
    )


def copurchase_triangles(
    spark: SparkSession, data_dir: str, n_colors: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the exact triangle count and a colouring estimate for the ``lineitem`` co-purchase graph.

    Two parts are adjacent if they appear on different lines of the same order. Returns one row:
    ``n_edges, triangles, estimate``.
    """
    line_items = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS basket", "l_linenumber AS line", "l_partkey AS item"
    )
    return count_basket_triangles(line_items, n_colors, seeded_draws(1, seed)[0])


def pair_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute common-neighbour link prediction scores for each pair in ``candidate_pairs``.

    Returns one row per ``pair_id``. Scores are null unless the pair has two distinct, non-null ids.
    """
    candidates = read_table(spark, data_dir, "candidate_pairs").drop("accepted")
    scored_pairs = closure.score_pairs(load_graph(spark, data_dir), candidates)
    return scored_pairs.select(
        "pair_id", "is_edge", "n_common", "jaccard", "adamic_adar"
    )


def closure_suggestions(
    spark: SparkSession, data_dir: str, min_common: int = 5, per_vertex: int = 3
) -> DataFrame:
    """Suggest, for each vertex, the missing edges that would close the most triangles.

    Returns ``vertex_id, rank_no, suggested_id, n_common``. All common neighbours are counted, including hubs.
    """
    return closure.suggest_edges(load_graph(spark, data_dir), min_common, per_vertex)
