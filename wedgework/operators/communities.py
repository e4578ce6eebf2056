"""Triangle-based community detection."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from wedgework.operators.blocks import ANCHOR_EXPR, assign_blocks
from wedgework.operators.clustering import triangles_per_edge
from wedgework.operators.components import connected_components
from wedgework.operators.graph import Graph, symmetrize_edges, single_graph
from wedgework.operators.task_kernels import chain_triangles
from wedgework.plans.checkpoints import Sized, store, store_with_partitioning
from wedgework.plans.groups import aggregate
from wedgework.plans.joins import join_by_size, skew_join

_CHAIN_SCHEMA = "chain bigint, vertex_id bigint, triangles bigint, partner bigint, later array<bigint>"


def percolate_triangles(pairs: DataFrame) -> DataFrame:
    """Return ``community_u, community_v, vertex_id, triangles`` for chains of triangles that share edges.

    Implements clique percolation (Palla et al. 2005) without a triangle self-join: each triangle links its three
    edges, and communities are the connected components of those links, identified by their smallest edge.

    Nearby triangles are partitioned into blocks of bounded size and chained locally. The distributed contraction
    then only needs a link for each pair of chains from different blocks that share an edge.
    """
    graph = Graph(pairs)
    chains = store(
        _fans_in_blocks(graph)
        .groupBy("block")
        .applyInArrow(chain_triangles, _CHAIN_SCHEMA)
    ).frame
    adjacency = graph.spread(
        chains.where("size(later) > 0").select("chain", "vertex_id", "later"),
        "vertex_id",
    )
    chain_links = adjacency.selectExpr("*", "explode(later) AS neighbor").selectExpr(
        "min(chain) OVER (PARTITION BY vertex_id, neighbor) AS u", "chain AS v"
    )
    components = connected_components(
        store(chain_links.where("u != v").distinct()).frame
    )
    joined = skew_join(
        chains.drop("later"),
        components.select("vertex_id AS chain", "component_id"),
        ["chain"],
        "left",
    )
    vertices = joined.selectExpr(
        "nvl(component_id, chain) AS component_id", "vertex_id", "triangles", "partner"
    )
    members = store(
        aggregate(
            vertices,
            ["component_id", "vertex_id"],
            triangles="sum(triangles)",
            partner="min(partner)",
        )
    )
    # The smallest edge connects the smallest member to that member's smallest partner.
    community_ids = aggregate(
        members.frame,
        ["component_id"],
        community_u="min(vertex_id)",
        community_v="min_by(partner, vertex_id)",
    )
    labelled_members = skew_join(members.frame, store(community_ids), ["component_id"])
    return labelled_members.select(
        "community_u", "community_v", "vertex_id", "triangles"
    )


def _fans_in_blocks(graph: Graph) -> DataFrame:
    """Return all triangles as ``block, u, v, closers`` (see ``Graph.fans``), with one partition per block."""
    # The outer explode prevents predicate pushdown, which would intersect the adjacency lists twice.
    all_fans = graph.fans().selectExpr(
        "a AS u", "b AS v", "explode_outer(array(closers)) AS closers"
    )
    stored = store_with_partitioning(
        graph.spread(all_fans.where("size(closers) > 0"), "u").sortWithinPartitions("u")
    )
    fans = stored.frame.selectExpr(
        "*", "size(closers) AS weight", "3L * size(closers) AS work"
    )
    anchors = aggregate(
        graph.with_rough_degree(fans, "v"), ["u"], anchor=ANCHOR_EXPR, work="sum(work)"
    )
    assigned_fans, n_blocks = assign_blocks(fans, anchors, ["u", "v"])
    return assigned_fans.select("block", "u", "v", "closers").repartitionById(
        n_blocks, "block"
    )


@single_graph
def cluster_by_similarity(
    graph: Graph, similarity: Fraction = Fraction(1, 2), min_strong: int = 3
) -> DataFrame:
    """Return ``vertex_id, standing, cluster_id`` using structural clustering (SCAN, Xu et al. 2007).

    An edge is strong if the cosine similarity of its endpoints' closed neighbourhoods is at least ``similarity``.
    A ``core`` has at least ``min_strong`` strong edges, and cores connected by strong edges form a cluster.
    A ``border`` has a strong edge to a core. Any other vertex is a ``bridge`` if it is adjacent to multiple
    clusters, and an ``outlier`` otherwise.
    """
    strong_arcs = symmetrize_edges(_filter_edges_by_similarity(graph, similarity))
    strong_degrees = aggregate(strong_arcs, ["vertex_id"], n="count(1)")
    cores = store(
        strong_degrees.where(f"n >= {min_strong}").selectExpr(
            "vertex_id", "true AS core"
        )
    )
    arcs_to_cores = graph.attach(strong_arcs, cores, "neighbor", "left_semi")
    arcs_to_cores = store(graph.attach(arcs_to_cores, cores, how="left")).frame

    core_edges = arcs_to_cores.where("core AND vertex_id < neighbor").selectExpr(
        "vertex_id AS u", "neighbor AS v"
    )
    clusters = connected_components(
        core_edges.unionByName(
            cores.frame.selectExpr("vertex_id AS u", "vertex_id AS v")
        )
    )
    candidate_clusters = graph.attach(
        arcs_to_cores.where("core IS NULL"), clusters, "neighbor"
    )
    borders = aggregate(
        candidate_clusters,
        ["vertex_id"],
        cluster_id="min(component_id)",
        standing="'border'",
    )
    core_members = clusters.frame.selectExpr(
        "vertex_id", "component_id AS cluster_id", "'core' AS standing"
    )
    members = store(core_members.unionByName(borders))

    non_members = aggregate(
        _find_adjacent_clusters(graph, members),
        ["vertex_id"],
        bridges="min(cluster_id) != max(cluster_id)",
    )
    bridges = non_members.where("bridges").selectExpr(
        "vertex_id", "bigint(NULL) AS cluster_id", "'bridge' AS standing"
    )
    classified = members.frame.unionByName(bridges).hint("merge")
    return graph.degrees.frame.join(classified, "vertex_id", "left").selectExpr(
        "vertex_id", "nvl(standing, 'outlier') AS standing", "cluster_id"
    )


def _find_adjacent_clusters(graph: Graph, members: Sized) -> DataFrame:
    """Return ``vertex_id, cluster_id`` for each edge between an unclustered vertex and a cluster member."""
    adjacency = join_by_size(
        graph.lists.frame,
        members.select("vertex_id", "cluster_id"),
        ["vertex_id"],
        "left",
    )
    arcs = adjacency.selectExpr(
        "cluster_id IS NULL AS outside",
        "nvl(cluster_id, vertex_id) AS sender",
        "explode(later) AS neighbor",
    )
    joined = graph.attach(
        arcs, members.select("vertex_id", "cluster_id"), "neighbor", "left"
    )
    return joined.where("outside != (cluster_id IS NULL)").selectExpr(
        "if(outside, sender, neighbor) AS vertex_id",
        "nvl(cluster_id, sender) AS cluster_id",
    )


def _filter_edges_by_similarity(graph: Graph, similarity: Fraction) -> DataFrame:
    # Compare squared values as decimals to avoid rounding errors and overflow.
    overlap_expr = f"cast(support + 2 AS decimal(19, 0)) * (support + 2) * {similarity.denominator**2}"
    is_strong = f"{overlap_expr} >= cast(u_degree + 1 AS decimal(19, 0)) * ({{}} + 1) * {similarity.numerator**2}"
    # Support counts are already partitioned by u, the lower-ranked endpoint. The degree of v is at least
    # support + 1, so edges that fail the threshold even at that lower bound are pruned before the shuffle on v.
    degrees = graph.degrees.select("vertex_id AS u", "degree AS u_degree")
    candidates = join_by_size(
        triangles_per_edge(graph, forward=True), degrees, ["u"]
    ).where(is_strong.format("support + 1"))
    return store(
        graph.with_degree(candidates, "v")
        .where(is_strong.format("v_degree"))
        .select("u", "v")
    ).frame
