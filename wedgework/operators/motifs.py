"""Graph motifs: directed and weighted triangles, 4-cliques and 4-cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.lists import slice_after, intersect_arrays
from wedgework.functions.measures import pair_count
from wedgework.operators.edges import edge_directions, merge_copies
from wedgework.operators.graph import Graph
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate, single_row_frame, sum_by
from wedgework.plans.ordering import top_ranked

PATTERNS = (
    "cycle",
    "transitive",
    "mutual_in",
    "mutual_out",
    "mutual_chain",
    "two_mutual",
    "all_mutual",
)

# Edge directions in a triangle u < v < w are encoded as 1 (toward the larger ID), 2 (toward the smaller) or 3 (mutual).
_PATTERN_EXPR = """CASE
    WHEN uv = 3 AND uw = 3 AND vw = 3 THEN 'all_mutual'
    WHEN int(uv = 3) + int(uw = 3) + int(vw = 3) = 2 THEN 'two_mutual'
    WHEN uv = 3 THEN CASE WHEN uw != vw THEN 'mutual_chain' WHEN uw = 1 THEN 'mutual_out' ELSE 'mutual_in' END
    WHEN uw = 3 THEN CASE WHEN uv = vw THEN 'mutual_chain' WHEN uv = 1 THEN 'mutual_out' ELSE 'mutual_in' END
    WHEN vw = 3 THEN CASE WHEN uv != uw THEN 'mutual_chain' WHEN uv = 2 THEN 'mutual_out' ELSE 'mutual_in' END
    WHEN uv = vw AND uv != uw THEN 'cycle'
    ELSE 'transitive'
END"""


def direction_census(records: DataFrame) -> DataFrame:
    """Return ``pattern, triangles`` counts for the seven directed triangle patterns formed by ``src -> dst`` edges."""
    graph = Graph(store(edge_directions(records)).frame, label="directions")
    patterns = single_row_frame(graph.spark).select(
        F.explode(F.lit(list(PATTERNS))).alias("pattern")
    )
    return sum_by(
        graph.triangles().selectExpr(f"{_PATTERN_EXPR} AS pattern", "1 AS triangles"),
        ["pattern"],
        patterns,
    )


def top_triangles_by_multiplicity(records: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` triangles by minimum edge multiplicity, breaking ties by total multiplicity, then IDs.

    Triangles made entirely of duplicated edges outrank all others, so that small subgraph is searched first. The
    full graph is searched only if the subgraph has fewer than ``n`` triangles.
    """
    edges = store(merge_copies(records)).frame

    def get_top_triangles(candidate_edges: DataFrame) -> DataFrame:
        weighted = (
            Graph(candidate_edges, label="copies")
            .triangles()
            .selectExpr(
                "u",
                "v",
                "w",
                "least(uv, uw, vw) AS min_weight",
                "uv + uw + vw AS total_weight",
            )
        )
        return top_ranked(
            weighted, n, F.desc("min_weight"), F.desc("total_weight"), "u", "v", "w"
        )

    top_from_duplicates = store(get_top_triangles(edges.where("copies > 1")))
    return (
        top_from_duplicates.frame
        if top_from_duplicates.n_rows == n
        else get_top_triangles(edges)
    )


def four_cliques_per_vertex(graph: Graph) -> DataFrame:
    """Return ``by..., vertex_id, cliques`` for each vertex in at least one 4-clique.

    A 4-clique is an edge plus two adjacent common neighbors of its endpoints, so the common neighbors
    (``closers``) are intersected with each of their own adjacency lists (Chiba and Nishizeki 1985).
    """
    exploded = (
        graph.fans()
        .selectExpr("*", "posexplode_outer(closers) AS (place, c)")
        .where("place + 1 < size(closers)")
    )
    triangles = exploded.selectExpr(
        *graph.by, "a", "b", "c", f"{slice_after('closers', 'place')} AS others"
    )
    with_adjacency = graph.attach(triangles, graph.lists, "c")
    cliques = with_adjacency.selectExpr(
        "*", f"{intersect_arrays('others', 'later')} AS fourths"
    )
    members = cliques.selectExpr(
        "*",
        "posexplode(if(size(fourths) > 0, concat(array(a, b, c), fourths), NULL)) AS (place, vertex_id)",
    )
    partial_counts = members.selectExpr(
        *graph.by, "vertex_id", "if(place < 3, size(fourths), 1) AS cliques"
    )
    return sum_by(partial_counts, [*graph.by, "vertex_id"])


def count_four_cycles(graph: Graph, groups: DataFrame | None = None) -> DataFrame:
    """Return ``by..., n_edges, four_cycles`` for each graph, with zeros for any other keys in ``groups``.

    Each cycle is counted as a pair of two-edge paths between its highest-ranked vertex (``top``) and the opposite
    vertex (``far``). The middle vertex must rank below ``top``, so no path runs through a hub to a low-degree
    ``top``, and the cost is the sum of the smaller endpoint degree over all edges (Wang et al. 2019).
    """
    ranked = store(
        graph.with_rough_degree(graph.forward_arcs(), "vertex_id", "neighbor")
    ).frame
    keys = ["vertex_id", *graph.by]
    adjacency = store(
        aggregate(
            ranked,
            keys,
            tops="collect_list(struct(neighbor AS top, neighbor_rough AS top_rough))",
        )
    )
    symmetrize_expr = "stack(2, vertex_id, neighbor, neighbor_rough, neighbor, vertex_id, vertex_id_rough)"
    arcs = ranked.selectExpr(
        *graph.by, f"{symmetrize_expr} AS (vertex_id, far, far_rough)"
    )
    paths = (
        graph.attach(arcs, adjacency)
        .selectExpr("*", "inline(tops)")
        .where("far_rough < top_rough OR (far_rough = top_rough AND far < top)")
    )
    cycle_counts = aggregate(paths, [*graph.by, "top", "far"], n="count(1)").selectExpr(
        *graph.by, "0 AS n_edges", f"{pair_count('n')} AS four_cycles"
    )
    edge_counts = graph.lists.frame.selectExpr(
        *graph.by, "size(later) AS n_edges", "0 AS four_cycles"
    )
    return sum_by(edge_counts.unionByName(cycle_counts), graph.by, groups)
