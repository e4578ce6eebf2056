"""Connected components by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from wedgework.operators.clustering import triangles_per_vertex
from wedgework.operators.graph import Graph, symmetrize_edges, single_graph
from wedgework.operators.task_kernels import link_roots
from wedgework.plans.checkpoints import Sized, store, store_table
from wedgework.plans.groups import aggregate
from wedgework.plans.joins import join_by_size, skew_join, skew_join_each

POINTER_JUMPS = 2
# Once at most this many edges remain after contraction, finish in a single task.
LOCAL_EDGE_THRESHOLD = 100_000


def connected_components(
    edges: DataFrame, local_edge_threshold: int = LOCAL_EDGE_THRESHOLD
) -> Sized:
    """Return ``vertex_id, component_id`` for each vertex; the component id is its smallest vertex id.

    In each iteration, every vertex follows its lowest-priority neighbour (priorities are random) for a few steps,
    and vertices that reach the same root are merged (Boegeholz, Brand and Todor 2020). This removes a constant
    fraction of the vertices regardless of their ids, so even a long path needs only O(log n) shrinking iterations.

    ``edges`` has columns ``u, v`` and should be cheap to rescan. A self-loop represents an isolated vertex.
    """
    root_maps, remaining = [], None
    for iteration in count():
        root_maps.append(choose_roots(edges, iteration))
        cross_edges = skew_join_each(
            edges.select("u", "v"), root_maps[-1], ["u", "v"]
        ).where("u_root != v_root")
        contracted_edges = cross_edges.selectExpr(
            "least(u_root, v_root) AS u", "greatest(u_root, v_root) AS v"
        )
        previous = remaining
        remaining = store_table(contracted_edges.distinct())
        if previous:
            previous.release()
        edges = remaining.frame
        if remaining.n_rows <= local_edge_threshold:
            break
    if remaining.n_rows:
        root_maps.append(
            store(
                edges.groupBy().applyInArrow(
                    link_roots, "vertex_id bigint, root bigint"
                )
            )
        )
    remaining.release()

    roots = store(root_maps[-1].frame)
    for root_map in reversed(root_maps[:-1]):
        roots = store(compose_root_maps(root_map.frame, roots))
    for root_map in root_maps:
        root_map.release()
    component_ids = store(
        aggregate(roots.frame, ["root"], component_id="min(vertex_id)")
    )
    return roots.with_frame(
        skew_join(roots.frame, component_ids, ["root"]).select(
            "vertex_id", "component_id"
        )
    )


def choose_roots(edges: DataFrame, iteration: int) -> Sized:
    """Return ``vertex_id, root`` for one contraction step, mapping each vertex to a nearby root."""
    vertex_priority = f"xxhash64(vertex_id, {iteration})"
    neighbor_priority = f"xxhash64(neighbor, {iteration})"
    root_expr = f"if({vertex_priority} <= min({neighbor_priority}), vertex_id, min_by(neighbor, {neighbor_priority}))"
    roots = store_table(
        aggregate(symmetrize_edges(edges), ["vertex_id"], root=root_expr)
    )
    for _ in range(POINTER_JUMPS):
        previous = roots
        roots = store_table(compose_root_maps(roots.frame, roots))
        previous.release()
    return roots


def compose_root_maps(roots: DataFrame, next_roots: Sized) -> DataFrame:
    """Compose two ``vertex_id, root`` maps. Roots missing from ``next_roots`` are left unchanged."""
    joined = skew_join(
        roots, next_roots.select("vertex_id AS root", "root AS next"), ["root"], "left"
    )
    return joined.selectExpr("vertex_id", "nvl(next, root) AS root")


@single_graph
def measure_components(graph: Graph, components: Sized) -> DataFrame:
    """Return ``component_id, n_vertices, n_edges, triangles`` for each of the graph's ``components``."""
    return aggregate(
        join_by_size(triangles_per_vertex(graph), components, ["vertex_id"]),
        ["component_id"],
        n_vertices="count(1)",
        n_edges="sum(degree) DIV 2",
        triangles="sum(triangles) DIV 3",
    )
