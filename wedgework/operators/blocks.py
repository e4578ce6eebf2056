"""Block-partitioned graphs whose partitioning stays fixed across iterations.

Vertices that share many triangles are co-located in one block, so most messages sent along edges are aggregated
within the task before the shuffle. Partitioning affects only shuffle volume, never results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.operators.components import compose_root_maps
from wedgework.operators.graph import Graph, symmetrize_edges
from wedgework.plans.checkpoints import store, store_with_partitioning, store_table
from wedgework.plans.groups import aggregate
from wedgework.plans.joins import join_by_size, task_count

ANCHOR_POINTER_JUMPS = 3
# Hubs are too widely connected to indicate which block a vertex belongs in.
HUB_DEGREE = 1_000
# Vertex groups that exceed this fraction of a block's workload are split.
MAX_GROUP_BLOCK_FRACTION = 1 / 4
# Given ``u, v, v_rough, weight`` edges grouped by ``u``, select the highest-weight non-hub neighbor, or else ``u``.
ANCHOR_EXPR = f"nvl(max(if(v_rough < {HUB_DEGREE}, struct(weight, v), NULL)).v, u)"


def assign_blocks(
    df: DataFrame, anchors: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a ``block`` column to a materialized ``df`` and return it with the number of blocks.

    Each row has a vertex ``u``, a cost estimate ``work``, and ``key`` columns that uniquely identify it.
    Vertices follow ``anchors`` (``u, anchor, work``) for a fixed number of pointer jumps, and those that reach the
    same root share a block, unless the group is oversized.
    """
    roots = store_table(
        anchors.selectExpr("u AS vertex_id", "anchor AS root", "work"),
        total="nvl(sum(work), 0)",
    )
    n_blocks = task_count(df.sparkSession, roots.metrics["total"])
    max_group_work = (
        int(MAX_GROUP_BLOCK_FRACTION * roots.metrics["total"] / n_blocks) + 1
    )
    if n_blocks == 1:
        roots.release()
        return df.selectExpr("*", f"int(pmod(u, {n_blocks})) AS block"), n_blocks
    for jump in range(1, ANCHOR_POINTER_JUMPS + 1):
        materialize = store if jump == ANCHOR_POINTER_JUMPS else store_table
        previous = roots
        roots = materialize(compose_root_maps(roots.frame, roots))
        previous.release()
    with_roots = join_by_size(df, roots.select("vertex_id AS u", "root AS home"), ["u"])
    # There are only a few oversized groups per block, so they are safe to broadcast.
    oversized = store(
        aggregate(
            with_roots, ["home"], n_parts=f"ceil(sum(work) / {max_group_work})"
        ).where("n_parts > 1")
    )
    block_expr = f"int(pmod(xxhash64(home, pmod(xxhash64({', '.join(key)}), nvl(n_parts, 1))), {n_blocks})) AS block"
    return (
        with_roots.join(F.broadcast(oversized.frame), "home", "left").selectExpr(
            *df.columns, block_expr
        ),
        n_blocks,
    )


@dataclass(frozen=True)
class BlockGraph:
    """A weighted graph whose edges are partitioned into ``n_blocks`` blocks, one per task.

    ``arcs`` has a ``block, vertex_id, neighbors, weights, strength`` row for each block in which a vertex has edges,
    so hubs are distributed across all blocks. An edge's weight is the sum of its partial weights across blocks.
    """

    arcs: DataFrame
    n_blocks: int

    @classmethod
    def from_links(cls, graph: Graph, weighted_edges: DataFrame) -> BlockGraph:
        """Partition ``u, v, weight`` edges of ``graph`` into blocks, where ``u`` precedes ``v`` in vertex order."""
        with_degrees = graph.spread(graph.with_rough_degree(weighted_edges, "v"), "u")
        aggs = {
            "later": "collect_list(v)",
            "weights": "collect_list(weight)",
            "anchor": ANCHOR_EXPR,
            "work": "count(1)",
        }
        adjacency = store_with_partitioning(
            aggregate(with_degrees, ["u"], **aggs)
        ).frame
        with_blocks, n_blocks = assign_blocks(adjacency, adjacency, ["u"])
        partitioned = with_blocks.select(
            "block", "u", "later", "weights"
        ).repartitionById(n_blocks, "block")
        edges = partitioned.selectExpr(
            "block", "u", "inline(arrays_zip(later, weights)) AS (v, weight)"
        )
        return cls._from_arcs(symmetrize_edges(edges), n_blocks)

    @classmethod
    def _from_arcs(cls, arcs: DataFrame, n_blocks: int) -> BlockGraph:
        aggs = {
            "neighbors": "collect_list(neighbor)",
            "weights": "collect_list(weight)",
            "strength": "sum(weight)",
        }
        return cls(
            store_with_partitioning(
                aggregate(arcs, ["vertex_id", "block"], **aggs)
            ).frame,
            n_blocks,
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` using ``block`` as the partition ID."""
        return df.repartitionById(self.n_blocks, "block")

    def contract(self, roots: DataFrame) -> BlockGraph:
        """Merge the vertices that share a root. ``roots`` has ``block, vertex_id, root`` for every row of ``arcs``."""
        roots = self.deal(roots)
        arcs = join_copartitioned(self.arcs, roots, ["vertex_id"]).selectExpr(
            "block",
            "root AS neighbor",
            "inline(arrays_zip(neighbors, weights)) AS (vertex_id, weight)",
        )
        with_roots = join_copartitioned(arcs, roots, ["vertex_id"])
        merged = aggregate(
            with_roots, ["root", "neighbor", "block"], weight="sum(weight)"
        )
        return self._from_arcs(
            merged.withColumnRenamed("root", "vertex_id"), self.n_blocks
        )


def join_copartitioned(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Hash join DataFrames already partitioned by ``block``, which bounds each task's hash table for ``right``."""
    return left.join(right.hint("shuffle_hash"), ["block", *on])
