"""PageRank with edges weighted by triangle count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wedgework.operators.blocks import BlockGraph, join_copartitioned
from wedgework.operators.clustering import triangles_per_edge
from wedgework.operators.graph import Graph, single_graph
from wedgework.plans.checkpoints import store, store_with_partitioning, store_table
from wedgework.plans.groups import aggregate

STEPS_PER_CHECKPOINT = 5


@single_graph
def triangle_rank(graph: Graph, n_steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return ``vertex_id, score`` after ``n_steps`` PageRank iterations with edges weighted by triangle count.

    Only vertices in a triangle are included, and their scores sum to 1. Edges stay partitioned by block, while scores
    are aggregated in shards hashed by vertex ID. Each block and shard have the same vertices in common in every
    iteration, so both store the IDs and shuffle only arrays of values in that order.
    """
    edges = triangles_per_edge(graph, forward=True, bridges=False).withColumnRenamed(
        "support", "weight"
    )
    blocks = BlockGraph.from_links(graph, edges)
    shard_expr = f"int(pmod(xxhash64(vertex_id), {blocks.n_blocks})) AS shard"
    routing_table = _pack_vertex_arrays(
        blocks.arcs.selectExpr("*", shard_expr), ids="vertex_id", strengths="strength"
    )
    routes_by_block = store_with_partitioning(routing_table).frame
    routes_by_shard = store_with_partitioning(
        routes_by_block.repartitionById(blocks.n_blocks, "shard")
    ).frame
    n_vertices = max(
        routes_by_shard.selectExpr("shard", "explode(ids)").distinct().count(), 1
    )

    scores = _aggregate_scores(routes_by_shard, "strengths", f"1D / {n_vertices}")
    checkpoints = []
    for step in range(1, n_steps + 1):
        packed_shares = _pack_vertex_arrays(scores, shares="score / strength")
        if step % STEPS_PER_CHECKPOINT == 0 and step < n_steps:
            checkpoints.append(store_table(packed_shares))
            packed_shares = checkpoints[-1].frame
        block_shares = join_copartitioned(
            routes_by_block, blocks.deal(packed_shares), ["shard"]
        )
        shares = block_shares.selectExpr(
            "block", "inline(arrays_zip(ids, shares)) AS (vertex_id, share)"
        )
        messages = join_copartitioned(blocks.arcs, shares, ["vertex_id"]).selectExpr(
            "block", "share", "weights", "posexplode(neighbors) AS (place, vertex_id)"
        )
        flows = aggregate(
            messages, ["vertex_id", "block"], flow="sum(share * weights[place])"
        ).selectExpr("*", shard_expr)
        packed_flows = _pack_vertex_arrays(flows, flows="flow").repartitionById(
            blocks.n_blocks, "shard"
        )
        shard_flows = routes_by_shard.join(
            packed_flows.hint("shuffle_hash"), ["shard", "block"]
        )
        scores = _aggregate_scores(
            shard_flows,
            "flows",
            f"(1 - {damping}D) / {n_vertices} + {damping}D * total",
        )
    final_scores = store(
        aggregate(scores, ["vertex_id", "shard"], score="max(score)").drop("shard")
    ).frame
    for checkpoint in checkpoints:
        checkpoint.release()
    return final_scores


def _pack_vertex_arrays(df: DataFrame, **exprs: str) -> DataFrame:
    """Collect each SQL expression into an array sorted by ``vertex_id``, with one row per ``block, shard``."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    packed = aggregate(
        df,
        ["block", "shard"],
        items=f"sort_array(collect_list(struct(vertex_id, {fields})))",
    )
    return packed.selectExpr(
        "block", "shard", *(f"items.{name} AS {name}" for name in exprs)
    )


def _aggregate_scores(packed: DataFrame, values_col: str, score_expr: str) -> DataFrame:
    """Unpack the vertex arrays and return ``shard, block, vertex_id, strength, score``.

    ``score_expr`` is a SQL expression that may reference ``total``, the per-vertex sum of ``values_col``.
    """
    vertex_window = "OVER (PARTITION BY vertex_id, shard)"
    keys = "shard", "block", "vertex_id"
    return (
        packed.selectExpr(
            "shard",
            "block",
            f"inline(arrays_zip(ids, strengths, {values_col})) AS (vertex_id, held, part)",
        )
        .selectExpr(
            *keys,
            f"sum(held) {vertex_window} AS strength",
            f"sum(part) {vertex_window} AS total",
        )
        .selectExpr(*keys, "strength", f"{score_expr} AS score")
    )
