"""Community detection using a synchronous variant of the Louvain method.

Each vertex moves to the neighboring community with the highest modularity gain. Each community is then contracted
into a single vertex, and the process repeats on the smaller graph (Blondel et al. 2008). Communities are disjoint.

Edges stay partitioned by block throughout. Each iteration sends every block the community assignments of its
vertices. Candidate communities are shuffled only for vertices whose edges span multiple blocks.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from wedgework.functions.hashing import DEFAULT_SEED
from wedgework.operators.blocks import BlockGraph, join_copartitioned
from wedgework.operators.clustering import triangles_per_edge
from wedgework.operators.components import compose_root_maps
from wedgework.operators.graph import Graph, single_graph
from wedgework.plans.checkpoints import (
    Sized,
    store,
    store_with_partitioning,
    store_table,
)
from wedgework.plans.groups import aggregate
from wedgework.plans.joins import ROWS_PER_SALT, join_by_size, skew_join

_STATE_COLUMNS = "vertex_id", "root", "strength", "blocks"


@single_graph
def triangle_modularity(
    graph: Graph, min_gain: float = 0.005, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``vertex_id, community_id, modularity`` from Louvain with edges weighted by triangle count.

    The community ID is the smallest vertex ID in the community. Vertices in no triangle have zero weight and remain
    singletons. ``modularity`` describes the whole clustering, so it is the same in every row.
    """
    edges = triangles_per_edge(graph, forward=True, bridges=False).withColumnRenamed(
        "support", "weight"
    )
    roots, modularity = louvain(BlockGraph.from_links(graph, edges), min_gain, seed)
    all_vertices = join_by_size(graph.degrees.frame, roots, ["vertex_id"], "left")
    members = store(
        all_vertices.selectExpr("vertex_id", "nvl(root, vertex_id) AS root")
    ).frame
    labels = store(aggregate(members, ["root"], community_id="min(vertex_id)"))
    return skew_join(members, labels, ["root"]).selectExpr(
        "vertex_id", "community_id", f"{modularity}D AS modularity"
    )


def louvain(
    graph: BlockGraph, min_gain: float, seed: int = DEFAULT_SEED
) -> tuple[Sized, float]:
    """Return the ``vertex_id, root`` community assignments and their modularity.

    Edge weights must be positive integers. Both local moving within a level and contraction across levels stop
    once the relative modularity gain is at most ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError(f"the least gain must be positive, not {min_gain}")
    levels = []
    while True:
        roots, initial_modularity, modularity = _move_vertices(
            graph, min_gain, seed + len(levels)
        )
        levels.append(roots.select("vertex_id", "root"))
        if _has_converged(initial_modularity, modularity, min_gain):
            break
        graph = graph.contract(
            roots.frame.selectExpr("explode(blocks) AS block", "vertex_id", "root")
        )
    roots = store(levels[-1].frame)
    for level in reversed(levels[:-1]):
        roots = store(compose_root_maps(level.frame, roots))
    for checkpoint in levels:
        checkpoint.release()
    return roots, modularity


def _has_converged(previous: float, current: float, min_gain: float) -> bool:
    # Use relative gain, since the first iterations on a dense graph add very little in absolute terms.
    return current - previous <= min_gain * abs(current)


def _move_vertices(
    graph: BlockGraph, min_gain: float, seed: int
) -> tuple[Sized, float, float]:
    """Run local moving from singleton communities and return ``(best state, initial modularity, best modularity)``."""
    strengths = aggregate(
        graph.arcs,
        ["vertex_id"],
        strength="sum(strength)",
        blocks="collect_list(block)",
    )
    vertices = store(
        strengths, total="sum(strength)", n_shared="count_if(size(blocks) > 1)"
    )
    state = vertices.select("vertex_id", "vertex_id AS root", "strength", "blocks")
    if not vertices.n_rows:
        return state, 0.0, 0.0
    replicas = vertices.frame.selectExpr(
        "explode(blocks) AS block",
        "vertex_id",
        "strength",
        "size(blocks) > 1 AS shared",
    )
    arcs = join_copartitioned(
        graph.arcs.drop("strength"),
        store_with_partitioning(graph.deal(replicas)).frame,
        ["vertex_id"],
    )
    history = []
    for iteration in count():
        updated = _sweep(
            _candidate_communities(graph, arcs, state.frame), vertices, seed, iteration
        )
        history.append((updated.metrics["modularity"], state))
        if not updated.metrics["n_unsettled"] or (
            iteration and _has_converged(history[-2][0], history[-1][0], min_gain)
        ):
            break
        state = updated.select(*_STATE_COLUMNS)
    modularity, best_state = max(history, key=lambda entry: entry[0])
    for checkpoint in [
        updated,
        *(state for _, state in history if state is not best_state),
    ]:
        checkpoint.release()
    return best_state, history[0][0], modularity


def _candidate_communities(
    graph: BlockGraph, arcs: DataFrame, state: DataFrame
) -> DataFrame:
    """Return one row per block, vertex and candidate community (its own, or a neighbor's in that block)."""
    replicas = state.selectExpr(
        "vertex_id", "root", "strength", "posexplode(blocks) AS (place, block)"
    )
    communities = aggregate(
        replicas,
        ["root"],
        volume="sum(if(place = 0, strength, 0))",
        blocks="collect_set(block)",
    )
    volumes = graph.deal(
        communities.selectExpr("explode(blocks) AS block", "root", "volume")
    )
    roots = graph.deal(replicas.selectExpr("block", "vertex_id AS neighbor", "root"))
    with_self_loop = (
        "arrays_zip(array_append(neighbors, vertex_id), array_append(weights, 0L))"
    )
    edges = arcs.selectExpr(
        "block",
        "vertex_id",
        "strength",
        "shared",
        f"inline({with_self_loop}) AS (neighbor, weight)",
    )
    candidates = aggregate(
        join_copartitioned(edges, roots, ["neighbor"]),
        ["vertex_id", "root", "block", "strength", "shared"],
        weight="sum(weight)",
        pull="sum(if(vertex_id = neighbor, 0, weight))",
        own="bool_or(vertex_id = neighbor)",
    )
    return join_copartitioned(candidates, volumes, ["root"])


def _select_best_community(
    candidates: DataFrame, keys: list[str], total_strength: int, seed: int
) -> DataFrame:
    """Return each vertex's current community (``home``), ``best`` candidate and modularity contribution (``share``)."""
    gain_expr = f"pull - strength / {total_strength}D * (volume - if(own, strength, 0))"
    score_expr = f"{gain_expr} + if(own, 2, xxhash64({seed}, root) / pow(2, 63)) * 1e-9"
    return aggregate(
        candidates,
        [*keys, "strength"],
        home="max(if(own, root, NULL))",
        home_volume="max(if(own, volume, NULL))",
        best=f"max_by(root, {score_expr})",
        best_volume=f"max_by(volume, {score_expr})",
        share=f"sum(if(own, weight - strength / {total_strength}D * volume, 0)) / {total_strength}D",
    )


def _sweep(candidates: DataFrame, vertices: Sized, seed: int, iteration: int) -> Sized:
    """Reassign all vertices synchronously, recording the modularity before the update as an observed metric."""
    total_strength = vertices.metrics["total"]
    local_moves = _select_best_community(
        candidates.where("NOT shared"), ["vertex_id", "block"], total_strength, seed
    )
    moves = local_moves.selectExpr("* EXCEPT (block)", "array(block) AS blocks")
    if vertices.metrics["n_shared"]:
        # A vertex's strength bounds its number of candidates, so only hubs are spread over multiple salt buckets.
        salt_expr = f"pmod(xxhash64(root), strength DIV {ROWS_PER_SALT} + 1) AS piece"
        salted = (
            candidates.where("shared")
            .selectExpr("*", salt_expr)
            .repartition("vertex_id", "piece")
        )
        keys = ["vertex_id", "root", "piece", "strength", "volume"]
        merged = aggregate(
            salted, keys, weight="sum(weight)", pull="sum(pull)", own="bool_or(own)"
        )
        shared = vertices.where("size(blocks) > 1").select(
            "vertex_id", "strength", "blocks"
        )
        shared_moves = join_by_size(
            _select_best_community(merged, ["vertex_id"], total_strength, seed),
            shared,
            ["vertex_id", "strength"],
        )
        moves = moves.unionByName(shared_moves)
    # Two vertices that select each other's communities could oscillate forever. Always accept moves to a larger
    # community, but accept moves to a smaller one at random, and never in the first iteration, when swaps are common.
    to_larger = f"array(best_volume, xxhash64({seed}, best)) > array(home_volume, xxhash64({seed}, home))"
    can_move = f"{to_larger} OR ({iteration} > 0 AND pmod(xxhash64({seed}, {iteration}, vertex_id), 4) > 0)"
    updated = moves.selectExpr(
        "vertex_id",
        f"if({can_move}, best, home) AS root",
        "strength",
        "blocks",
        "share",
        "best != home AS unsettled",
    )
    return store_table(
        updated, modularity="sum(share)", n_unsettled="count_if(unsettled)"
    )
