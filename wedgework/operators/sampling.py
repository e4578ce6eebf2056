"""Uniform triangle and wedge sampling. Results are deterministic for a given seed, regardless of input partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wedgework.functions.hashing import DEFAULT_SEED, random_below, random_key
from wedgework.functions.measures import pair_count
from wedgework.operators.edges import neighbor_blocks, vertex_degrees
from wedgework.operators.graph import Graph, symmetrize_edges, single_graph
from wedgework.plans.checkpoints import Sized, store
from wedgework.plans.groups import aggregate, sum_by
from wedgework.plans.joins import HotKeys, join_by_size, skew_join

NEIGHBOR_BLOCK = 256
VERTICES_PER_CHUNK = 20_000


@single_graph
def sample_triangles(graph: Graph, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``n`` triangles ``u, v, w`` uniformly without replacement by taking the lowest random keys."""
    return (
        graph.triangles()
        .orderBy(random_key(seed, "u", "v", "w"), "u", "v", "w")
        .limit(n)
    )


def closure_by_degree_band(
    edges: DataFrame, n_draws: int = 10_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the wedge closure rate by center degree, returning ``band, n_vertices, wedges, closed_share``.

    Degrees are bucketed into power-of-two bands, and ``n_draws`` wedges are sampled with replacement from each.
    A draw selects a center weighted by its wedge count, then two of its neighbors (Seshadhri et al. 2013).
    ``edges`` must be distinct ``u, v`` rows that are cheap to rescan. Only the sampled wedges are materialized.
    """
    if n_draws < 1:
        raise ValueError(f"the number of draws must be at least 1, not {n_draws}")
    centers = store(
        vertex_degrees(edges)
        .where("degree > 1")
        .selectExpr(
            "*",
            "shiftleft(1L, length(bin(degree)) - 1) AS band",
            f"{pair_count('degree')} AS wedges",
        )
    )
    bands = store(
        aggregate(centers.frame, ["band"], n_vertices="count(1)", wedges="sum(wedges)")
    )
    samples = store(
        _sample_wedge_centres(centers, bands, n_draws, seed)
        .withColumn("one", random_below("degree", seed, "'one'", "band", "draw"))
        .withColumn("step", random_below("degree - 1", seed, "'step'", "band", "draw"))
        .selectExpr(
            "band",
            "draw",
            "vertex_id",
            "explode(array(one, (one + 1 + step) % degree)) AS place",
        )
        .selectExpr("*", f"place DIV {NEIGHBOR_BLOCK} AS block_no")
    )
    hot_keys = HotKeys(centers.frame, ["vertex_id"], "degree")
    sampled_centers = samples.with_frame(samples.frame.select("vertex_id").distinct())
    arcs = skew_join(
        symmetrize_edges(edges.select("u", "v")),
        sampled_centers,
        ["vertex_id"],
        "left_semi",
        hot_keys,
    )
    endpoints = join_by_size(
        neighbor_blocks(store(arcs).frame, NEIGHBOR_BLOCK),
        samples,
        ["vertex_id", "block_no"],
    )
    endpoint_expr = f"neighbors[int(place % {NEIGHBOR_BLOCK})]"
    sampled_wedges = store(
        aggregate(
            endpoints,
            ["band", "draw"],
            u=f"min({endpoint_expr})",
            v=f"max({endpoint_expr})",
        )
    )
    closed_wedges = join_by_size(edges, sampled_wedges, ["u", "v"]).selectExpr(
        "band", "1 AS closed"
    )
    totals = sum_by(
        bands.frame.unionByName(closed_wedges, allowMissingColumns=True), ["band"]
    )
    return totals.selectExpr(
        "band", "n_vertices", "wedges", f"closed / {n_draws} AS closed_share"
    )


def _sample_wedge_centres(
    centers: Sized, bands: Sized, n_draws: int, seed: int
) -> DataFrame:
    """Sample centers per band, weighted by wedge count, by matching random offsets to cumulative count ranges."""
    n_chunks = centers.n_rows // VERTICES_PER_CHUNK + 1
    chunked = centers.frame.selectExpr(
        "*", f"pmod(xxhash64(vertex_id), {n_chunks}) AS chunk"
    )
    chunk_offsets = store(
        aggregate(chunked, ["band", "chunk"], wedges="sum(wedges)").selectExpr(
            "band",
            "chunk",
            "sum(wedges) OVER (PARTITION BY band ORDER BY chunk) - wedges AS chunk_start",
            f"sum(wedges) OVER (PARTITION BY band) DIV {n_draws} + 1 AS cell_size",
        )
    )
    prefix_sums = chunked.selectExpr(
        "*", "sum(wedges) OVER (PARTITION BY band, chunk ORDER BY vertex_id) AS upto"
    )
    # Bin the ranges into roughly one cell per draw to turn the range join into an equi-join.
    ranges = (
        join_by_size(prefix_sums, chunk_offsets, ["band", "chunk"])
        .selectExpr(
            "*", "chunk_start + upto - wedges AS low", "chunk_start + upto - 1 AS high"
        )
        .selectExpr(
            "*", "explode(sequence(low DIV cell_size, high DIV cell_size)) AS cell"
        )
    )
    random_offsets = store(
        bands.frame.selectExpr("*", f"explode(sequence(1, {n_draws})) AS draw")
        .withColumn("ticket", random_below("wedges", seed, "'centre'", "band", "draw"))
        .selectExpr(
            "band", "draw", "ticket", f"ticket DIV (wedges DIV {n_draws} + 1) AS cell"
        )
    )
    return join_by_size(ranges, random_offsets, ["band", "cell"]).where(
        "ticket BETWEEN low AND high"
    )
