"""Triangle counts maintained incrementally from a stream of edge changes, without full recomputation."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wedgework.functions.coloring import Draw
from wedgework.functions.times import DAY_MICROS, period_number, period_start
from wedgework.operators.changes import latest_changes, valid_changes
from wedgework.operators.estimators import (
    color_sample,
    explode_surviving_trials,
    with_trials,
)
from wedgework.operators.graph import symmetrize_edges
from wedgework.operators.incremental import BatchEffect, edge_table
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate, single_row_frame
from wedgework.plans.joins import ROWS_PER_SALT, HotKeys
from wedgework.sources.folders import OwnFolder, list_folders_with_marker
from wedgework.sources.keyed_table import KeyedTable
from wedgework.streaming.base import StreamJob

VERTEX_BUCKETS = 16
BUCKETS_MARKER = "_BUCKETS-{}"


class GraphStreamJob(StreamJob):
    """Base class for jobs that maintain a graph's ``edges`` and incrementally update its ``counts``.

    Each batch reads, writes and compacts only the affected partitions of ``edges``. If ``by`` is set, each value of
    that column has its own graph and partition. Otherwise vertices are hashed into ``n_buckets`` buckets and each
    edge is stored in the buckets of both endpoints. Partition pruning helps to the extent that buckets outnumber
    a batch's vertices. The bucket count cannot be changed once the folder exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        counts_schema: str,
        by: str | None = None,
        n_buckets: int = 1,
    ):
        if n_buckets < 1:
            raise ValueError(
                f"the number of buckets must be at least 1, not {n_buckets}"
            )
        if not list_folders_with_marker(spark, folder, BUCKETS_MARKER.format("*")):
            OwnFolder(spark, folder, "layout").mark(BUCKETS_MARKER.format(n_buckets))
        elif not list_folders_with_marker(
            spark, folder, BUCKETS_MARKER.format(n_buckets)
        ):
            raise ValueError(
                f"the edges in {folder} were not filed in {n_buckets} buckets"
            )
        super().__init__(spark, folder)
        self._by = [by] if by else []
        self._n_buckets = n_buckets
        self.edges = edge_table(spark, f"{folder}/edges", by or "bucket")
        self.counts = KeyedTable(
            spark, f"{folder}/counts", counts_schema, counts_schema.split()[:1]
        )

    @abstractmethod
    def increments(self, effect: BatchEffect) -> DataFrame:
        """Return the increments to add to ``counts`` for a batch."""

    def hubs(self) -> HotKeys | None:
        """Return the high-degree vertices if they are known without sampling the edges, otherwise ``None``."""
        return None

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = store(latest_changes(batch_df, self._by)).frame
        # Update counts first: they depend on the pre-batch edges, including when a batch is replayed after a crash.
        if not self.counts.has(batch_id):
            partitions = {
                part
                for (part,) in self._filed(batch_df)
                .select(self.edges.partition)
                .distinct()
                .collect()
            }
            effect = BatchEffect(
                self.edges.unmerged(partitions).drop("bucket"),
                latest_df,
                self._by,
                self.hubs(),
            )
            self.counts.add(self.increments(effect), batch_id)
        self.edges.upsert(self._filed(latest_df), batch_id)

    def _filed(self, edges_df: DataFrame) -> DataFrame:
        if self._by:
            return edges_df
        bucket_exprs = ", ".join(
            f"pmod(xxhash64({endpoint}), {self._n_buckets})" for endpoint in "uv"
        )
        return edges_df.selectExpr(
            "*", f"explode(array_distinct(array({bucket_exprs}))) AS bucket"
        )


class VertexTriangles(GraphStreamJob):
    """Maintains each vertex's exact degree and triangle count, starting from an empty graph."""

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = VERTEX_BUCKETS
    ):
        super().__init__(
            spark,
            folder,
            "vertex_id bigint, degree bigint, triangles bigint",
            n_buckets=n_buckets,
        )

    def hubs(self) -> HotKeys:
        high_degree_df = self.counts.unmerged().where(f"degree > {ROWS_PER_SALT}")
        return HotKeys(
            aggregate(high_degree_df, ["vertex_id"], degree="max(degree)"),
            ["vertex_id"],
            "degree",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return valid_changes(stream_df).drop("received_at")

    def increments(self, effect: BatchEffect) -> DataFrame:
        degrees_df = symmetrize_edges(effect.edges()).selectExpr(
            "vertex_id", "step AS degree", "0 AS triangles"
        )
        return degrees_df.unionByName(
            effect.corners().selectExpr("vertex_id", "0 AS degree", "step AS triangles")
        )

    def result(self) -> DataFrame:
        return self.counts.read().where("degree > 0")


class ColorEstimates(GraphStreamJob):
    """Maintains one color-sampling triangle estimate per draw.

    Changes to edges whose endpoints have different colors are filtered out on ingestion.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n_colors: int,
        draws: Sequence[Draw],
        n_buckets: int = VERTEX_BUCKETS,
    ):
        super().__init__(
            spark,
            folder,
            "trial bigint, n_edges bigint, estimate bigint",
            n_buckets=n_buckets,
        )
        self._n_colors, self._draws = n_colors, draws
        trials_df = with_trials(single_row_frame(spark), [draw.trial for draw in draws])
        self.counts.replace(
            trials_df.selectExpr("trial", "0 AS n_edges", "0 AS estimate"), version=-1
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return color_sample(
            valid_changes(stream_df).drop("received_at"), self._n_colors, self._draws
        )

    def increments(self, effect: BatchEffect) -> DataFrame:
        trial_deltas_df = explode_surviving_trials(
            effect.edges_and_triangles(), self._n_colors, self._draws
        )
        return trial_deltas_df.selectExpr(
            "trial", "n_edges", f"triangles * {self._n_colors**2}L AS estimate"
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class WindowTriangles(GraphStreamJob):
    """Counts added edges and their triangles in sliding windows of ``n_days`` that start at each UTC midnight."""

    def __init__(self, spark: SparkSession, folder: str, n_days: int = 3):
        if n_days < 1:
            raise ValueError(f"a window must last at least 1 day, not {n_days}")
        super().__init__(
            spark,
            folder,
            "window_start timestamp, n_edges bigint, triangles bigint",
            by="first_day",
        )
        self._n_days = n_days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        day = period_number("changed_at", DAY_MICROS)
        additions_df = valid_changes(stream_df).where("present").drop("received_at")
        return additions_df.selectExpr(
            "*", f"explode(sequence({day} - {self._n_days - 1}, {day})) AS first_day"
        )

    def increments(self, effect: BatchEffect) -> DataFrame:
        window_start = period_start("first_day", DAY_MICROS)
        return effect.edges_and_triangles().selectExpr(
            f"{window_start} AS window_start", "n_edges", "triangles"
        )

    def result(self) -> DataFrame:
        return self.counts.read()
