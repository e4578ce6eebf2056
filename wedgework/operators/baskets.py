"""Basket co-occurrence graphs: two items share an edge if they appear on different lines of the same basket.

Regular baskets are expanded into edges. Giant baskets are not, since k items produce k^2 edges and k^3 triangles.
Items in the same giant baskets and on the same large lines (``full_line``) form an equivalence class (``kind``).
Edges and triangles between classes are counted by tiled matrix multiplication. A sparse graph of *corrections* holds
the residual: +1 for an edge found only in a regular basket, -1 for a pair that has no edge because it shares a small
line. Expanding (classes + corrections)^3 gives the exact count for any number of giant baskets and lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wedgework.functions.coloring import Draw, color, same_color
from wedgework.operators.graph import Graph
from wedgework.operators.sweeps import count_and_estimate
from wedgework.operators.task_kernels import count_in_tiles
from wedgework.plans.checkpoints import Sized, store
from wedgework.plans.groups import aggregate, sum_by
from wedgework.plans.joins import HotKeys, skew_join, skew_join_each, shuffle_partitions
from wedgework.plans.ordering import add_row_numbers_sorted

BLOCK_SIZE = 256
GIANT_SIZE = 500
FULL_LINE_SHARE = 1 / 16
TILE_KINDS = 1_024
# Approximate cost of enumerating one triangle, measured in scalar multiplications of a matrix product.
PRODUCTS_PER_TRIANGLE = 1_000
WHOLE_GRAPH = -1


def count_basket_triangles(
    lines: DataFrame,
    n_colors: int,
    draw: Draw,
    giant_size: int = GIANT_SIZE,
    tile_kinds: int = TILE_KINDS,
) -> DataFrame:
    """Return one ``n_edges, triangles, estimate`` row from ``basket, line, item`` rows, estimating by color sampling.

    Baskets with more than ``giant_size`` items are treated as giant. If their overlaps create so many classes that
    enumerating triangles would be cheaper, the threshold is doubled. The threshold never affects the result.
    """
    # A null line marks an item that appears on multiple lines and therefore pairs with every other item.
    line_expr = "if(min(line) = max(line), min(line), NULL)"
    items = store(
        aggregate(
            lines.dropna(subset=["basket", "line", "item"]),
            ["basket", "item"],
            line=line_expr,
        )
    ).frame
    basket_sizes = aggregate(items, ["basket"], n="count(1)")
    while (
        giant_baskets := store(
            basket_sizes.where(f"n > {giant_size}"), listing="sum(pow(n, 3))"
        )
    ).n_rows:
        tagged_items = skew_join(
            items,
            giant_baskets,
            ["basket"],
            "left",
            HotKeys(giant_baskets.frame, ["basket"], "n"),
        )
        members = _with_full_line_ids(
            tagged_items.where("n IS NOT NULL").drop("n"), giant_size * FULL_LINE_SHARE
        )
        classes = _assign_item_classes(members)
        if (
            classes.metrics["n_kinds"] ** 3
            <= PRODUCTS_PER_TRIANGLE * giant_baskets.metrics["listing"]
        ):
            corrections = _edge_corrections(
                build_basket_edges(tagged_items.where("n IS NULL").drop("n")),
                members,
                classes,
            )
            return _count_by_item_class(
                classes, corrections, n_colors, draw, tile_kinds
            )
        basket_sizes = giant_baskets.frame
        giant_size = 2 * giant_size + 1
    return count_and_estimate(Graph(build_basket_edges(items)), n_colors, draw)


def build_basket_edges(items: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return ``basket, u, v`` edges from distinct ``basket, item`` rows, excluding pairs on the same ``line``.

    Baskets with more than ``block_size`` items are hashed into blocks. Each pair of blocks gets its own
    join key, so no single row or task holds the whole basket.
    """
    large_baskets = store(
        aggregate(items, ["basket"], n="count(1)").where(f"n > {block_size}")
    )
    bucketed = skew_join(
        items,
        large_baskets,
        ["basket"],
        "left",
        HotKeys(large_baskets.frame, ["basket"], "n"),
    ).selectExpr(
        "*",
        f"nvl(n DIV {block_size}, 0) AS last_block",
        "pmod(xxhash64(item), last_block + 1) AS block",
    )
    key = ["basket", "block", "last_block"]
    blocks = store(
        aggregate(
            bucketed.repartition(*key), key, items="collect_list(struct(item, line))"
        )
    ).frame
    tiles = blocks.selectExpr("basket", "items AS firsts", "items AS seconds")
    if large_baskets.n_rows:
        replicated = blocks.where("last_block > 0").selectExpr(
            "*", "explode(sequence(0L, last_block)) AS partner"
        )
        left = replicated.where("block != partner").selectExpr(
            "basket", "block", "partner", "items AS firsts"
        )
        right = replicated.selectExpr(
            "basket", "partner AS block", "block AS partner", "items AS seconds"
        )
        block_pairs = left.join(right.hint("merge"), ["basket", "block", "partner"])
        tiles = tiles.unionByName(block_pairs.select(*tiles.columns))
    return (
        tiles.selectExpr("*", "inline(firsts) AS (u, u_line)")
        .selectExpr("*", "inline(seconds) AS (v, v_line)")
        .where("u < v AND (u_line = v_line) IS NOT TRUE")
        .select("basket", "u", "v")
    )


def _with_full_line_ids(members: DataFrame, size_threshold: float) -> DataFrame:
    """Add a ``full_line`` ID for giant-basket lines larger than ``size_threshold``; other lines get null."""
    line_sizes = aggregate(
        members.where("line IS NOT NULL"), ["basket", "line"], n="count(1)"
    )
    full_lines = store(
        line_sizes.where(f"n > {max(size_threshold, 1)}").selectExpr(
            "*", "monotonically_increasing_id() AS full_line"
        )
    )
    with_line_ids = skew_join(
        members.where("line IS NOT NULL"), full_lines, ["basket", "line"], "left"
    ).drop("n")
    return store(
        with_line_ids.unionByName(
            members.where("line IS NULL"), allowMissingColumns=True
        )
    ).frame


def _assign_item_classes(members: DataFrame) -> Sized:
    """Return ``item, kind, giants, full_lines``, where ``kind`` is a zero-based equivalence class ID."""
    signature = {
        "giants": "sort_array(collect_list(basket))",
        "full_lines": "sort_array(collect_list(full_line))",
    }
    items = store(aggregate(members, ["item"], **signature))
    class_ids = store(
        add_row_numbers_sorted(
            items.frame.drop("item").distinct(), list(signature), "kind"
        )
    )
    return store(
        skew_join(items.frame, class_ids, list(signature)).select(
            "item", "kind", *signature
        ),
        n_kinds="max(kind) + 1",
    )


def _edge_corrections(
    regular_edges: DataFrame, members: DataFrame, classes: Sized
) -> DataFrame:
    """Return ``u, v, u_kind, v_kind, sign`` for pairs whose adjacency differs from what their classes imply."""
    small_line_items = members.where("line IS NOT NULL AND full_line IS NULL")
    same_line_pairs = build_basket_edges(
        small_line_items.selectExpr(
            "struct(basket, line) AS basket", "item", "int(NULL) AS line"
        )
    )
    candidates = regular_edges.selectExpr("u", "v", "true AS linked").unionByName(
        same_line_pairs.selectExpr("u", "v", "false AS linked")
    )
    pairs = store(
        aggregate(
            candidates,
            ["u", "v"],
            linked="bool_or(linked)",
            n_parting="count_if(NOT linked)",
        )
    ).frame
    shared_baskets, shared_lines = (
        f"array_size(array_intersect(u_{column}, v_{column}))"
        for column in ("giants", "full_lines")
    )
    signed_pairs = skew_join_each(pairs, classes, ["u", "v"], "left").selectExpr(
        "*",
        f"nvl({shared_baskets} - {shared_lines}, 0) AS n_joining",
        "int(linked OR n_joining > n_parting) - int(n_joining > 0) AS sign",
    )
    return store(
        signed_pairs.where("sign != 0").select("u", "v", "u_kind", "v_kind", "sign")
    ).frame


def _count_by_item_class(
    classes: Sized, corrections: DataFrame, n_colors: int, draw: Draw, tile_kinds: int
) -> DataFrame:
    """Count the full graph and each color subgraph as separate parts, enumerating only all-correction triangles."""
    items = _union_graph_parts(
        classes.frame, classes.frame.withColumn("part", color("item", n_colors, draw))
    )
    monochromatic = corrections.where(
        same_color("u", "v", n_colors=n_colors, draw=draw)
    )
    corrections = _union_graph_parts(
        corrections, monochromatic.withColumn("part", color("u", n_colors, draw))
    )

    class_sizes = aggregate(
        items, ["part", "kind", "giants", "full_lines"], size="count(1)"
    )
    correction_triangles = Graph(corrections, ["part"], "sign").triangles()
    terms = (
        _multiply_tiles(
            class_sizes,
            _correction_matrix_entries(corrections),
            classes.metrics["n_kinds"],
            tile_kinds,
        )
        .unionByName(corrections.selectExpr("part", "2 * sign AS ends", "0 AS walks"))
        .unionByName(
            correction_triangles.selectExpr(
                "part", "0 AS ends", "6 * uv * uw * vw AS walks"
            )
        )
    )
    part_totals = sum_by(terms, ["part"]).selectExpr(
        f"if(part = {WHOLE_GRAPH}, ends DIV 2, 0) AS n_edges",
        f"if(part = {WHOLE_GRAPH}, walks DIV 6, 0) AS triangles",
        f"if(part = {WHOLE_GRAPH}, 0, walks DIV 6 * {n_colors**2}) AS estimate",
    )
    return sum_by(part_totals, [])


def _union_graph_parts(whole_graph: DataFrame, by_color: DataFrame) -> DataFrame:
    return whole_graph.selectExpr("*", f"{WHOLE_GRAPH}L AS part").unionByName(by_color)


def _correction_matrix_entries(corrections: DataFrame) -> DataFrame:
    """Return ``part, kind, other, steps, paths``: signed counts of 1- and 2-hop correction paths between classes."""
    symmetrize_expr = (
        "stack(2, u, u_kind, v_kind, v, v_kind, u_kind) AS (item, kind, other)"
    )
    arcs = corrections.selectExpr("part", "sign", symmetrize_expr).where(
        "other IS NOT NULL"
    )
    neighbor_counts = store(
        aggregate(
            arcs, ["item", "part", "kind", "other"], net="sum(sign)", n="count(1)"
        )
    ).frame
    two_hop = (
        aggregate(
            neighbor_counts,
            ["item", "part"],
            ends="collect_list(struct(other, net, n))",
        )
        .selectExpr("*", "explode(ends) AS x")
        .selectExpr("*", "explode(ends) AS y")
        .where("x.other <= y.other")
        .selectExpr(
            "part",
            "x.other AS kind",
            "y.other",
            "x.net * y.net - if(x.other = y.other, x.n, 0) AS paths",
        )
    )
    one_hop = neighbor_counts.where("kind <= other").selectExpr(
        "part", "kind", "other", "net AS steps"
    )
    return sum_by(
        one_hop.unionByName(two_hop, allowMissingColumns=True),
        ["part", "kind", "other"],
    )


def _multiply_tiles(
    class_sizes: DataFrame, entries: DataFrame, n_kinds: int, tile_kinds: int
) -> DataFrame:
    """Compute ``part, ends, walks`` with one task per triple of class tiles ``(i, j, k)`` where ``i <= j``."""
    last_tile = (n_kinds - 1) // tile_kinds
    tiles_expr = f"explode(sequence(0L, {last_tile}L))"
    tiled_classes = (
        class_sizes.selectExpr(
            "*", f"kind DIV {tile_kinds} AS own", f"{tiles_expr} AS x"
        )
        .selectExpr("*", f"{tiles_expr} AS y")
        .selectExpr(
            *class_sizes.columns,
            "stack(3, 'i', own, x, y, 'j', x, own, y, 'k', x, y, own) AS (role, i, j, k)",
        )
        .where("i <= j")
    )
    tiled_entries = entries.selectExpr(
        "*", f"kind DIV {tile_kinds} AS i", f"other DIV {tile_kinds} AS j"
    ).selectExpr(
        "*", f"explode(if(steps = 0, array(i), sequence(0L, {last_tile}L))) AS k"
    )
    key = ["part", "i", "j", "k"]
    n_partitions = max(shuffle_partitions(class_sizes.sparkSession), last_tile**2)
    classes, entries = (
        df.repartition(n_partitions, *key).groupBy(*key)
        for df in (tiled_classes, tiled_entries)
    )
    return classes.cogroup(entries).applyInArrow(
        count_in_tiles, "part bigint, ends decimal(28, 0), walks decimal(28, 0)"
    )
