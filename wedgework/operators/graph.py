"""The graph representation that all exact counting shares.

Vertices are put in one order, busy ones last, and every edge is listed once, at its earlier end. A hub then
has an almost empty list however many neighbours it has: a list of length k takes k neighbours of about that
degree or more, so no list is much longer than ``sqrt(2 * edges)``. A triangle is found exactly once, at the
edge between its two earlier vertices, by intersecting their lists (Schank and Wagner 2005; Suri and
Vassilvitskii 2011). Open wedges are never made into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property, wraps
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.lists import slice_after, intersect_arrays
from wedgework.plans.checkpoints import WORD_BYTES, Sized, store
from wedgework.plans.groups import aggregate, sum_by
from wedgework.plans.joins import (
    HotKeys,
    fits_broadcast,
    skew_join,
    skew_join_each,
    skew_join_with_salt,
    task_count,
)

# Any order of the vertices gives the same triangles, so degrees need only be rough: they are gauged on one
# row in 32, and vertices below BUSY_DEGREE simply go by id. That spares a shuffle of all the edges.
GAUGE_ONE_IN = 32
BUSY_DEGREE = 128
# So many busy vertices take some 16 MB to broadcast, where joining them would shuffle all the edges twice.
MAX_BROADCAST_BUSY = 500_000
MANY_COPIES = 10_000
BUNDLE_SIZE = 1_000
# The lists that the task of one tile hashes, and the ids that weigh as much in a shuffle as a row itself does.
TILE_BYTES = 128 << 20
IDS_PER_ROW = 4


def undirected(records: DataFrame) -> DataFrame:
    """Turn ``src, dst`` into ``u < v``, dropping loops and null ends. Repeats and other columns stay."""
    ends = "bigint(least(src, dst)) AS u", "bigint(greatest(src, dst)) AS v"
    return records.where("src != dst").selectExpr("* EXCEPT (src, dst)", *ends)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Turn every edge ``u, v`` into two rows ``vertex_id, neighbor``. Other columns stay."""
    each_end = edges.selectExpr("*", "explode(array(u, v)) AS vertex_id")
    return each_end.selectExpr("* EXCEPT (u, v)", "if(vertex_id = u, v, u) AS neighbor")


class Graph:
    """A simple undirected graph, or one for each value of the ``by`` columns, stored for repeated use.

    ``pairs`` has the columns ``u < v`` and non-null ``by`` columns, and may repeat an edge. ``label`` names a
    non-null column whose values ``triangles`` should report; with it, each edge must occur once. Or else
    ``merge`` is an SQL aggregate that makes one label of the few that an edge has, or null to leave the edge out.

    The ``by`` columns are just part of the keys, so one large graph among many spreads over all tasks.
    """

    def __init__(
        self,
        pairs: DataFrame,
        by: Sequence[str] = (),
        label: str | None = None,
        merge: str | None = None,
    ):
        self.spark = pairs.sparkSession
        self.by = list(by)
        self._labelled = label is not None
        self._merge = merge
        pairs = pairs.selectExpr(
            *by, "u", "v", *([f"{label} AS label"] if label else [])
        )
        gauge = self._gauge(pairs)
        if gauge.metrics["most_copies"] > MANY_COPIES:
            # All copies of an edge would go to one task, so they are merged at the source first.
            pairs = store(pairs.distinct()).frame
            gauge = self._gauge(pairs)
        of_vertices = gauge.where("vertex_id IS NOT NULL AND neighbor IS NULL")
        busy = of_vertices.select(*by, "vertex_id", "n AS rough")
        self._busy = replace(
            busy, bounded=gauge.metrics["n_busy"] <= MAX_BROADCAST_BUSY
        )
        self._has_busy = gauge.metrics["n_busy"] > 0
        self._hubs = HotKeys(self._busy.frame, [*by, "vertex_id"], "rough")
        self._n_tasks = task_count(self.spark, gauge.metrics["n_pairs"])
        n_wedges = "nvl(sum(size(later) * (size(later) - 1D) / 2), 0)"
        self.lists = store(
            self._forward_lists(pairs),
            n_edges="nvl(sum(size(later)), 0)",
            n_wedges=n_wedges,
        )
        self.n_edges: int = self.lists.metrics["n_edges"]

    @classmethod
    def from_records(cls, records: DataFrame, by: Sequence[str] = ()) -> Graph:
        """The graph of raw ``src, dst`` records, whatever their direction, repeats, loops and nulls."""
        return cls(undirected(records), by)

    def _gauge(self, pairs: DataFrame) -> Sized:
        """Rough row counts of the busy vertices, the much-copied edges, and the whole input."""
        vertex = ["vertex_id", *self.by]
        edge = ["vertex_id", *self.by, "neighbor"]
        groups = symmetrize_edges(pairs.sample(1 / GAUGE_ONE_IN, seed=0)).groupingSets(
            [vertex, edge, []], *edge
        )
        return store(
            groups.agg(F.expr(f"count(1) * {GAUGE_ONE_IN} AS n")).where(
                f"n >= {BUSY_DEGREE}"
            ),
            n_pairs="nvl(max(n), 0) DIV 2",
            n_busy="count(vertex_id)",
            most_copies="nvl(max(if(neighbor IS NULL, 0, n)), 0)",
        )

    def _forward_lists(self, pairs: DataFrame) -> DataFrame:
        """``vertex_id, by..., later[, labels]``: each vertex's later neighbours, in the order of the graph."""
        ranked = self.with_rough_degree(pairs, "u", "v")
        # Spark sorts rows to collect them, and sorts fastest when the first key tells them apart.
        keys = ["vertex_id", *self.by]
        arcs = ranked.selectExpr(
            "*",
            "if(u_rough <= v_rough, u, v) AS vertex_id",
            "if(u_rough <= v_rough, v, u) AS neighbor",
            "greatest(u_rough, v_rough) AS rough",
        ).repartition(self._n_tasks, *keys)
        if not self._labelled:
            return aggregate(
                arcs,
                keys,
                later="sort_array(collect_set(struct(rough, neighbor))).neighbor",
            )
        if self._merge:
            arcs = aggregate(
                arcs, [*keys, "neighbor", "rough"], label=self._merge
            ).where("label IS NOT NULL")
        lists = aggregate(
            arcs, keys, arcs="sort_array(collect_list(struct(rough, neighbor, label)))"
        )
        return lists.selectExpr(*keys, "arcs.neighbor AS later", "arcs.label AS labels")

    def attach(
        self, rows: DataFrame, table: Sized, at: str = "vertex_id", how: str = "inner"
    ) -> DataFrame:
        """Join a per-vertex ``table`` to column ``at`` of ``rows``, which may be as skewed as the degrees."""
        renamed = table.with_frame(table.frame.withColumnRenamed("vertex_id", at))
        return skew_join(rows, renamed, [*self.by, at], how, self._hubs)

    def spread(self, rows: DataFrame, at: str) -> DataFrame:
        """Partition rows for the edges by their earlier end, which is column ``at``, unless they lie so already."""
        return rows.repartition(self._n_tasks, at, *self.by)

    def with_rough_degree(self, rows: DataFrame, *ends: str) -> DataFrame:
        """Add ``<end>_rough``: about the degree of a busy vertex, else 0. Vertices go by it, then by id."""
        if not self._has_busy:
            return rows.selectExpr("*", *(f"0L AS {end}_rough" for end in ends))
        return self._with_count(rows, self._busy, "rough", ends)

    def with_degree(self, rows: DataFrame, *ends: str) -> DataFrame:
        """Add the exact ``<end>_degree`` for each named column; 0 for an id outside the graph."""
        return self._with_count(rows, self.degrees, "degree", ends)

    def _with_count(
        self, rows: DataFrame, counts: Sized, name: str, ends: Sequence[str]
    ) -> DataFrame:
        joined = skew_join_each(rows, counts, ends, "left", self._hubs, self.by)
        return joined.selectExpr(
            *rows.columns, *(f"nvl({end}_{name}, 0) AS {end}_{name}" for end in ends)
        )

    @cached_property
    def degrees(self) -> Sized:
        """``by..., vertex_id, degree``."""
        ends = self.lists.frame.selectExpr(
            *self.by,
            "size(later) AS n",
            "posexplode(concat(array(vertex_id), later)) AS (place, vertex_id)",
        ).selectExpr(*self.by, "vertex_id", "if(place = 0, n, 1) AS degree")
        return store(sum_by(ends, [*self.by, "vertex_id"]))

    def forward_arcs(self) -> DataFrame:
        """``by..., vertex_id, neighbor``: every edge once, from its earlier to its later end."""
        return self.lists.frame.selectExpr(
            *self.by, "vertex_id", "explode(later) AS neighbor"
        )

    def edges(self) -> DataFrame:
        """``by..., u, v``: every edge once, with ``u < v``."""
        return self.forward_arcs().selectExpr(
            *self.by,
            "least(vertex_id, neighbor) AS u",
            "greatest(vertex_id, neighbor) AS v",
        )

    def labelled_edges(self) -> DataFrame:
        """The ``edges`` of a labelled graph, each with its ``label``."""
        arcs = self.lists.frame.selectExpr(
            "*", "inline(arrays_zip(later, labels)) AS (x, label)"
        )
        return arcs.selectExpr(
            *self.by, "least(vertex_id, x) AS u", "greatest(vertex_id, x) AS v", "label"
        )

    def sized_edges(self) -> Sized:
        """``edges`` with their size, for looking up whether pairs are linked."""
        return Sized(
            self.edges(),
            self.n_edges,
            self.n_edges * WORD_BYTES * (3 + len(self.by)),
            {},
        )

    def arcs(self) -> DataFrame:
        """``by..., vertex_id, neighbor``: every edge in both directions."""
        return symmetrize_edges(self.edges())

    def bundle(
        self, arcs: DataFrame, item: str = "neighbor", keys: Sequence[str] = ()
    ) -> DataFrame:
        """``by..., vertex_id, piece, keys..., items``: the SQL ``item`` of each arc, packed into arrays.

        A busy vertex gets several pieces, of about ``BUNDLE_SIZE`` arcs each.
        """
        placed = self.with_rough_degree(arcs, "vertex_id").selectExpr(
            "*",
            f"pmod(xxhash64(neighbor), vertex_id_rough DIV {BUNDLE_SIZE} + 1) AS piece",
        )
        place = ["vertex_id", *self.by, "piece"]
        grouped = placed.repartition(self._n_tasks, *place)
        return aggregate(grouped, [*place, *keys], items=f"collect_list({item})")

    def with_bundles(self, rows: DataFrame, bundles: Sized) -> DataFrame:
        """Join each row to all the ``bundles`` of its ``vertex_id``. A hub's pieces go to different tasks."""
        requests = self.with_rough_degree(rows, "vertex_id").selectExpr(
            *rows.columns,
            f"explode(sequence(0L, vertex_id_rough DIV {BUNDLE_SIZE})) AS piece",
        )
        return skew_join(requests, bundles, [*self.by, "vertex_id", "piece"]).drop(
            "piece"
        )

    def fans(self) -> DataFrame:
        """``by..., a, b, closers``: every edge once, with the third vertices of the triangles found at it."""
        return (
            self._paired_lists()
            .selectExpr(*self.by, "a", "b", "closers")
            .union(self._last_fans())
        )

    def _last_fans(self) -> DataFrame:
        return self.lists.frame.selectExpr(
            *self.by, "vertex_id", "element_at(later, -1)", "slice(later, 1, 0)"
        )

    def sides(self, bridges: bool = True) -> DataFrame:
        """``by..., u, v, support`` from earlier to later ends, whose sums are the triangles of each edge.

        ``bridges`` are the edges in no triangle.
        """
        if fits_broadcast(self.lists):
            sides = (
                self.fans()
                .selectExpr("*", "explode(array(a, b)) AS u")
                .selectExpr(
                    "*", "explode(if(u = a, concat(array(b), closers), closers)) AS v"
                )
                .selectExpr(
                    *self.by, "u", "v", "if(v = b, size(closers), 1) AS support"
                )
            )
            return sides if bridges else sides.where("support > 0")
        # The fans lie with their b, so the sides from b are counted on the spot. Those from a go back in one row.
        paired = self._paired_lists()
        site = [name for name in (*self.by, "b", "_salt") if name in paired.columns]
        found = paired.selectExpr(
            "*", "posexplode_outer(concat(array(b), closers)) AS (place, v)"
        ).selectExpr(
            *site,
            "if(place = 0, a, b) AS u",
            "v",
            "if(place = 0, closers, NULL) AS closers",
        )
        counted = aggregate(found, found.columns, n="count(1)").selectExpr(
            *self.by, "u", "v AS first", "closers", "nvl(array_size(closers), n) AS n"
        )
        sent = (
            counted.union(self._last_fans().selectExpr("*", "0L"))
            if bridges
            else counted.where("n > 0")
        )
        return (
            self.spread(sent, "u")
            .selectExpr(
                "*",
                "posexplode(concat(array(first), nvl(closers, array()))) AS (place, v)",
            )
            .selectExpr(*self.by, "u", "v", "if(place = 0, n, 1) AS support")
        )

    def _paired_lists(self) -> DataFrame:
        # Only what follows b in the list of a can be in the list of b, so only that part is sent along.
        # Nothing follows the last of a list, so that edge is not sent at all.
        of_a = [f"{slice_after('later', 'place')} AS a_later"]
        of_b = ["later AS b_later"]
        if self._labelled:
            of_a += [
                f"{slice_after('labels', 'place')} AS a_labels",
                "labels[place] AS ab",
            ]
            of_b += ["labels AS b_labels"]
        placed = self.lists.frame.selectExpr(
            "*", "posexplode(slice(later, 1, size(later) - 1)) AS (place, b)"
        )
        arcs = placed.selectExpr(*self.by, "vertex_id AS a", "b", *of_a)
        lists = self.lists.select(*self.by, "vertex_id AS b", *of_b)
        paired = skew_join_with_salt(arcs, lists, [*self.by, "b"], "left", self._hubs)
        return paired.selectExpr(
            "*", f"{intersect_arrays('a_later', 'b_later')} AS closers"
        )

    def _tile_colors(self) -> int | None:
        """The number of colours for ``_tiled_lists``, if that shuffles at most half as much as ``_paired_lists``."""
        if self._labelled or fits_broadcast(self.lists):
            return None
        n_colors = 2
        n_tiles = max(
            2 * self.spark.sparkContext.defaultParallelism,
            self.lists.n_bytes / TILE_BYTES,
        )
        while comb(n_colors + 1, 2) < n_tiles:
            n_colors += 1
        tiled = (
            n_colors * self.n_edges
            + IDS_PER_ROW * comb(n_colors + 1, 2) * self.lists.n_rows
        )
        return (
            n_colors
            if 2 * tiled < self.lists.metrics["n_wedges"] + IDS_PER_ROW * self.n_edges
            else None
        )

    def _tiled_lists(self, n_colors: int) -> DataFrame:
        """``by..., a, b, closers``, with a row for each colour of the closers.

        Vertices are hashed to colours, and a triangle is found in the tile of the colours of its two later vertices.
        So a list is sent once per colour and not once per neighbour, which is far less if it is long.
        """

        def color(vertex: str) -> str:
            return f"int(pmod(xxhash64({vertex}), {n_colors}))"

        tile = "int(greatest(j, k) * (greatest(j, k) + 1) DIV 2 + least(j, k)) AS tile"
        pieces = f"transform(sequence(0, {n_colors - 1}), k -> filter(later, x -> {color('x')} = k)) AS pieces"
        split = self.lists.frame.selectExpr("*", pieces).selectExpr(
            "*", "posexplode_outer(pieces) AS (k, of_k)"
        )
        split = split.where("size(of_k) > 0")
        of_b = split.selectExpr("*", f"{color('vertex_id')} AS j").selectExpr(
            *self.by, tile, "vertex_id AS b", "of_k AS b_later"
        )
        of_a = (
            split.selectExpr("*", "posexplode(slice(pieces, 1, k + 1)) AS (j, of_j)")
            .where("size(of_j) > 0")
            .selectExpr(
                *self.by,
                tile,
                "vertex_id AS a",
                "of_k",
                "if(j = k, NULL, of_j) AS of_j",
            )
        )
        of_a, of_b = (
            rows.repartitionById(comb(n_colors + 1, 2), "tile") for rows in (of_a, of_b)
        )
        arcs = of_a.selectExpr("*", "explode(array(true, false)) AS from_k").selectExpr(
            "*",
            "if(from_k, nvl(of_j, of_k), of_k) AS a_later",
            "explode(if(from_k, of_k, of_j)) AS b",
        )
        paired = arcs.join(of_b.hint("shuffle_hash"), ["tile", *self.by, "b"])
        return paired.selectExpr(
            *self.by, "a", "b", f"{intersect_arrays('a_later', 'b_later')} AS closers"
        )

    def tallies(self) -> DataFrame:
        """``by..., n_edges, triangles``: a row per edge, whose sums are the edges and triangles of each graph."""
        return self.fans().selectExpr(
            *self.by, "1 AS n_edges", "size(closers) AS triangles"
        )

    def totals(self) -> DataFrame:
        """``by..., n_edges, triangles`` for each graph."""
        return sum_by(self.tallies(), self.by)

    def triangles(self) -> DataFrame:
        """``by..., u, v, w``: every triangle once, with ``u < v < w``.

        A labelled graph adds ``uv``, ``uw`` and ``vw``, the labels of the three edges. They travel with the
        lists, so the triangles are not joined to the edges again.
        """
        n_colors = self._tile_colors()
        paired = self._tiled_lists(n_colors) if n_colors else self._paired_lists()
        # An outer explode keeps the optimizer from adding a filter that would intersect the lists twice more.
        found = paired.selectExpr("*", "explode_outer(closers) AS c").where(
            "c IS NOT NULL"
        )
        corners = [
            "least(a, b, c) AS u",
            "greatest(least(a, b), least(greatest(a, b), c)) AS v",
            "greatest(a, b, c) AS w",
        ]
        if not self._labelled:
            return found.selectExpr(*self.by, *corners)
        labelled = found.selectExpr(
            *self.by,
            *corners,
            "a",
            "b",
            "ab",
            "a_labels[array_position(a_later, c) - 1] AS ac",
            "b_labels[array_position(b_later, c) - 1] AS bc",
        )
        opposite = {"uv": "w", "uw": "v", "vw": "u"}
        sides = [
            f"CASE {x} WHEN a THEN bc WHEN b THEN ac ELSE ab END AS {s}"
            for s, x in opposite.items()
        ]
        return labelled.selectExpr(*self.by, "u", "v", "w", *sides)

    def edges_and_triangles(self) -> DataFrame:
        """``by..., u, v, w, n_edges, triangles``: a row for each edge and each triangle, ready to be summed.

        An edge repeats ``v`` as ``w``, so that one test of the vertices serves both kinds of row.
        """
        edges = self.edges().selectExpr("*", "v AS w", "1 AS n_edges", "0 AS triangles")
        return edges.unionByName(
            self.triangles().selectExpr(
                *self.by, "u", "v", "w", "0 AS n_edges", "1 AS triangles"
            )
        )


def single_graph(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark an operator whose result has no place for ``by`` columns, so that it refuses a keyed ``Graph``."""

    @wraps(operator)
    def checked(graph: Graph, *args, **kwargs):
        if graph.by:
            raise ValueError(
                f"{operator.__name__} takes one graph, not one per {', '.join(graph.by)}"
            )
        return operator(graph, *args, **kwargs)

    return checked
