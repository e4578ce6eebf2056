"""Apply batches of changes to a persisted graph and track the triangles each batch adds or removes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.operators.changes import invalid_changes, latest_changes, valid_changes
from wedgework.operators.clustering import triangles_per_vertex
from wedgework.operators.graph import Graph, symmetrize_edges
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate
from wedgework.plans.joins import (
    HotKeys,
    fits_broadcast,
    skew_join_each,
    prefilter_by_endpoints,
    filter_by_endpoints,
)
from wedgework.sources.keyed_table import KeyedTable
from wedgework.sources.tables import SCHEMAS

# Edge presence bit flags: present before the batch, present after it, and present in the initial graph.
BEFORE, AFTER, AT_START = 1, 2, 4


def edge_table(
    spark: SparkSession, path: str, partition_col: str | None = None
) -> KeyedTable:
    """Return a table of the latest change per edge, also keyed by the integer ``partition_col`` if given.

    Changes are ordered by event time, not arrival time. Deletes are kept as tombstones (``present`` is false),
    so a late-arriving add cannot restore an edge. Initial edges have no timestamp, so any change supersedes them.
    """
    key = [partition_col, "u", "v"] if partition_col else ["u", "v"]
    schema = f"{''.join(f'{name} bigint, ' for name in key)}changed_at timestamp, change_id bigint, present boolean"
    return KeyedTable(
        spark,
        path,
        schema,
        key,
        newest=["changed_at", "change_id"],
        partition=partition_col,
    )


def as_starting_edges(pairs: DataFrame) -> DataFrame:
    """Convert ``u, v`` rows to initial edges with the ``edge_table`` schema."""
    return pairs.selectExpr(
        "u",
        "v",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "true AS present",
    )


def merge_feed(
    initial_edges: DataFrame, feed: DataFrame, path: str, n_batches: int = 3
) -> DataFrame:
    """Upsert a change feed into the edge table under ``path`` and return ``u, v, last_added_at``.

    The table is initialized from ``initial_edges``, and every merged ``change_id`` is recorded. Unprocessed rows,
    regardless of arrival time, are split into ``n_batches`` ranges of ``received_at``. An interrupted run can
    therefore resume, a feed can arrive whole or in increments in any order, and replaying it writes nothing.
    """
    if n_batches < 1:
        raise ValueError(f"the number of batches must be at least 1, not {n_batches}")
    spark = feed.sparkSession
    edges = edge_table(spark, f"{path}/edges")
    quarantine = KeyedTable(
        spark,
        f"{path}/quarantine",
        f"{SCHEMAS['edge_changes']}, reason string",
        ["change_id"],
    )
    processed_ids = KeyedTable(
        spark, f"{path}/merged", "change_id bigint", ["change_id"]
    )
    edges.replace(as_starting_edges(initial_edges.select("u", "v").distinct()), 0)

    unprocessed = feed.distinct().join(
        processed_ids.unmerged(), "change_id", "left_anti"
    )
    pending = store(
        unprocessed,
        first="unix_micros(min(received_at))",
        last="unix_micros(max(received_at))",
    )
    start, end = pending.metrics["first"], pending.metrics["last"]
    for batch_end in sorted(
        {
            start + (end - start) * (i + 1) // n_batches
            for i in range(n_batches)
            if pending.n_rows
        }
    ):
        batch = pending.frame.where(
            f"unix_micros(received_at) BETWEEN {start} AND {batch_end}"
        )
        # Commit the ids last. A crash before then replays the batch, which is idempotent for the other two tables.
        quarantine.upsert(invalid_changes(batch), quarantine.next_version())
        edges.upsert(latest_changes(valid_changes(batch)), edges.next_version())
        processed_ids.upsert(batch, processed_ids.next_version())
        start = batch_end + 1
    edges.compact()
    return (
        edges.read()
        .where("present")
        .selectExpr("u", "v", "changed_at AS last_added_at")
    )


def find_affected_edges(
    stored: DataFrame,
    changes: DataFrame,
    by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the rows of ``stored`` for changed edges and for any edge that may form a triangle with one.

    All such edges share an endpoint with a changed edge. However, a hub appears in nearly every batch and may have
    more edges than the batch itself. In that case, third vertices are searched for only among the neighbours of each
    change's lower-degree endpoint. Passing the hubs as ``hot`` avoids scanning ``stored`` to detect them.

    If the batch is too large to broadcast, the result may include false positives, which avoids two shuffles of
    ``stored``.
    """
    key = [*by, "vertex_id"]
    endpoints = store(symmetrize_edges(changes).select(*key).distinct())
    hot = hot or HotKeys(symmetrize_edges(stored), key)
    if hot.sizes.metrics["largest"] <= endpoints.n_rows:
        if not by and not fits_broadcast(endpoints):
            return prefilter_by_endpoints(stored, endpoints.frame, ["u", "v"])
        return store(filter_by_endpoints(stored, endpoints, ["u", "v"], hot, by)).frame

    with_degrees = skew_join_each(changes, hot.sizes, ["u", "v"], "left", hot, by)
    low_degree_ids = with_degrees.selectExpr(
        *by, "if(nvl(u_n_rows, 0) <= nvl(v_n_rows, 0), u, v) AS vertex_id"
    ).distinct()
    neighbors = symmetrize_edges(
        filter_by_endpoints(stored, store(low_degree_ids), ["u", "v"], hot, by)
    ).selectExpr(*key, "false AS is_end")
    vertices = aggregate(
        neighbors.unionByName(endpoints.frame.selectExpr("*", "true AS is_end")),
        key,
        is_end="bool_or(is_end)",
    )
    induced_edges = skew_join_each(
        stored, store(vertices), ["u", "v"], "inner", hot, by
    )
    return store(
        induced_edges.where("u_is_end OR v_is_end").select(*stored.columns)
    ).frame


class BatchEffect:
    """The edge and triangle deltas from applying valid changes to ``stored``, which has the ``edge_table`` schema.

    Only edges that could form a triangle with a changed edge are shuffled and counted, so apart from scanning
    ``stored``, the cost scales with the batch rather than the graph. Both inputs may have a few rows per edge;
    deduplicate a raw feed with ``latest_changes`` first.
    """

    def __init__(
        self,
        stored: DataFrame,
        changes: DataFrame,
        by: Sequence[str] = (),
        hot: HotKeys | None = None,
    ):
        self._by = list(by)
        existing = find_affected_edges(stored, changes, by, hot).selectExpr(
            "*", "true AS known"
        )
        combined = existing.unionByName(
            changes.selectExpr(*stored.columns, "false AS known")
        )
        before = "nvl(max(if(label.known, label, NULL)).present, false)"
        after = "max(label).present"
        at_start = "bool_or(label.changed_at IS NULL)"
        bitmask = f"{BEFORE} * int({before}) + {AFTER} * int({after}) + {AT_START} * int({at_start})"
        presence_expr = f"if({before} OR {after}, tinyint({bitmask}), NULL)"
        self._graph = Graph(
            combined,
            by,
            "struct(changed_at, change_id, present, known)",
            merge=presence_expr,
        )

    def edges(self) -> DataFrame:
        """Return ``by..., u, v, step`` for each edge that was added (1) or removed (-1)."""
        presence = self._graph.labelled_edges().withColumnRenamed("label", "life")
        return _presence_deltas(presence).select(*self._by, "u", "v", "step")

    def triangles(self) -> DataFrame:
        """Return one ``by..., u, v, w, step`` row for each triangle that was added (1) or removed (-1)."""
        return self._triangle_steps().select(*self._by, "u", "v", "w", "step")

    def edges_and_triangles(self) -> DataFrame:
        """Return the batch's delta to ``Graph.edges_and_triangles``, with counts of 1 or -1."""
        edges = self.edges().selectExpr(
            "*", "v AS w", "step AS n_edges", "0 AS triangles"
        )
        return edges.unionByName(
            self.triangles().selectExpr("*", "0 AS n_edges", "step AS triangles")
        ).drop("step")

    def corners(self) -> DataFrame:
        """Return ``by..., vertex_id, step, at_start`` for each vertex of each added or removed triangle."""
        return self._triangle_steps().selectExpr(
            *self._by, "explode(array(u, v, w)) AS vertex_id", "step", "at_start"
        )

    def _triangle_steps(self) -> DataFrame:
        return _presence_deltas(
            self._graph.triangles().selectExpr("*", "uv & uw & vw AS life")
        )


def _presence_deltas(presence: DataFrame) -> DataFrame:
    delta = f"int(life & {AFTER} > 0) - int(life & {BEFORE} > 0)"
    at_start = f"life & {AT_START} > 0"
    return presence.selectExpr(
        "*", f"{delta} AS step", f"{at_start} AS at_start"
    ).where("step != 0")


class VertexTriangleTable:
    """Persisted per-vertex triangle counts, updated incrementally for the vertices each batch affects.

    The graph is stored alongside the counts, as its initial edges plus the latest change per edge. Batches are
    therefore deduplicated by content: only changes newer than the stored ones apply, and a replay writes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "vertex_id bigint, triangles bigint, gained bigint, lost bigint"
        self.counts = KeyedTable(spark, f"{path}/counts", schema, ["vertex_id"])
        self._start, self._changes, self._batch = (
            edge_table(spark, f"{path}/{name}")
            for name in ("start", "changes", "batch")
        )

    def start(self, pairs: DataFrame) -> None:
        """Persist the initial graph and its triangle counts, unless already initialized."""
        if not self.counts.has(0):
            graph = Graph(
                self._start.read()
                if self._start.has(0)
                else pairs.selectExpr("bigint(u)", "bigint(v)")
            )
            self._start.replace(as_starting_edges(graph.edges()), 0)
            self.counts.replace(
                triangles_per_vertex(graph).selectExpr("*", "0 AS gained", "0 AS lost"),
                0,
            )

    def apply(self, changes: DataFrame) -> None:
        """Update the counts from a batch of valid changes, skipping any that are stale or already applied."""
        self._finish_batch()
        latest = latest_changes(changes).alias("new")
        existing = self._changes.unmerged().alias("old")
        is_stale = "(old.changed_at, old.change_id) >= (new.changed_at, new.change_id)"
        pending = store(
            latest.join(
                existing,
                F.expr(f"old.u = new.u AND old.v = new.v AND {is_stale}"),
                "left_anti",
            )
        )
        if pending.n_rows:
            self._batch.replace(pending.frame, self.counts.next_version())
            self._finish_batch()
            self._batch.drop_history()

    def _finish_batch(self) -> None:
        """Apply the staged batch, which serves as a write-ahead log so the same batch is completed after a crash."""
        version = self._batch.last_version()
        if version is None:
            return
        if not self.counts.has(version):
            effect = BatchEffect(
                self._start.read().unionByName(self._changes.unmerged()),
                self._batch.read(),
            )
            delta_exprs = (
                "step AS triangles",
                "if(at_start, 0, step) AS gained",
                "if(at_start, -step, 0) AS lost",
            )
            self.counts.add(
                effect.corners().selectExpr("vertex_id", *delta_exprs), version
            )
        self._changes.upsert(self._batch.read(), version)

    def since_start(self) -> DataFrame:
        """Return ``vertex_id, triangles_before, gained, lost, triangles_after`` relative to the initial graph.

        The result does not depend on how the changes were batched.
        """
        affected = self.counts.read().where("gained > 0 OR lost > 0")
        before_expr = "triangles - gained + lost AS triangles_before"
        return affected.selectExpr(
            "vertex_id", before_expr, "gained", "lost", "triangles AS triangles_after"
        )
