"""Batch and streaming jobs that consume the ``edge_changes`` and ``edge_lines`` feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.functions.coloring import seeded_draws
from wedgework.functions.hashing import DEFAULT_SEED
from wedgework.jobs.inputs import read_edge_pairs
from wedgework.operators.changes import closure_times, daily_history, valid_changes
from wedgework.operators.incremental import VertexTriangleTable, merge_feed
from wedgework.sources.folders import new_folder
from wedgework.sources.tables import read_table
from wedgework.streaming.activity import HourlyActivity
from wedgework.streaming.base import StreamJob, replay
from wedgework.streaming.lines import LineIngest
from wedgework.streaming.reservoir import ReservoirEstimate
from wedgework.streaming.triangles import (
    VERTEX_BUCKETS,
    ColorEstimates,
    VertexTriangles,
    WindowTriangles,
)


def merge_edge_changes(
    spark: SparkSession,
    data_dir: str,
    n_batches: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the change feed into a stored copy of ``graph_edges``, resuming from any state in ``output_dir``.

    Returns ``u, v, last_added_at`` for the final edge set. The change with the latest event time determines an
    edge's state, regardless of arrival order. Invalid changes are written to a ``quarantine`` table.
    """
    changes = read_table(spark, data_dir, "edge_changes")
    output_path = output_dir or new_folder(spark, "merged-edges")
    return merge_feed(read_edge_pairs(spark, data_dir), changes, output_path, n_batches)


def update_vertex_triangles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to stored per-vertex counts in one batch and report triangles gained and lost.

    Returns one row per vertex that gained or lost a triangle between the initial and final graphs. Rerunning with the
    same ``output_dir`` applies only new changes, and the result is still relative to the initial graph.
    """
    table = VertexTriangleTable(
        spark, output_dir or new_folder(spark, "vertex-triangles")
    )
    table.start(read_edge_pairs(spark, data_dir))
    table.apply(valid_changes(read_table(spark, data_dir, "edge_changes")))
    return table.since_start()


def daily_triangle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day edge and triangle counts.

    Returns one row per UTC day with a change, based on event time rather than arrival time.
    """
    return daily_history(
        read_edge_pairs(spark, data_dir),
        valid_changes(read_table(spark, data_dir, "edge_changes")),
    )


def triangle_closure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long new triangles take to form, from first edge to second and from second edge to closure.

    Returns the ``triangles`` count for each pair of ``open_days`` and ``close_days``, both in whole days.
    """
    return closure_times(valid_changes(read_table(spark, data_dir, "edge_changes")))


def stream_line_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``edge_lines`` into a table of distinct edges per file, quarantining malformed lines.

    Returns ``file_id, n_lines, n_bad, n_loops, n_edges``. A malformed line does not cause its file to be rejected.
    """
    job = LineIngest(spark, output_dir or new_folder(spark, "line-ingest"))
    return job.catch_up(
        replay(read_table(spark, data_dir, "edge_lines"), "line_no", job.folder)
    )


def _replay_edge_changes(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        replay(
            read_table(job.spark, data_dir, "edge_changes"),
            "unix_micros(received_at)",
            job.folder,
        )
    )


def stream_change_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count edge additions, removals, affected vertices and late-arriving changes per hour.

    Returns one row per UTC hour with a change. A change is late if received more than an hour after its event time.
    """
    return _replay_edge_changes(
        HourlyActivity(spark, output_dir or new_folder(spark, "hourly-activity")),
        data_dir,
    )


def stream_vertex_triangles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int = VERTEX_BUCKETS,
) -> DataFrame:
    """Maintain exact per-vertex degrees and triangle counts as edges are added and removed.

    The graph starts empty. Returns ``vertex_id, degree, triangles`` for vertices with an edge in the final graph.
    """
    output_path = output_dir or new_folder(spark, "live-triangles")
    return _replay_edge_changes(
        VertexTriangles(spark, output_path, n_buckets), data_dir
    )


def stream_color_estimates(
    spark: SparkSession,
    data_dir: str,
    n_colors: int = 4,
    n_trials: int = 5,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
    n_buckets: int = VERTEX_BUCKETS,
) -> DataFrame:
    """Maintain coloring estimates over the change feed, storing only monochromatic edges.

    The graph starts empty. Returns ``trial, n_edges, estimate``.
    """
    output_path = output_dir or new_folder(spark, "live-estimates")
    return _replay_edge_changes(
        ColorEstimates(
            spark, output_path, n_colors, seeded_draws(n_trials, seed), n_buckets
        ),
        data_dir,
    )


def stream_window_triangles(
    spark: SparkSession, data_dir: str, n_days: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Count triangles among the edges added in each sliding window, to detect bursts of clustered activity.

    Returns ``window_start, n_edges, triangles``. Removals are ignored.
    """
    return _replay_edge_changes(
        WindowTriangles(spark, output_dir or new_folder(spark, "windows"), n_days),
        data_dir,
    )


def stream_reservoir_estimate(
    spark: SparkSession,
    data_dir: str,
    size: int = 20_000,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the triangle count among all added edges from a uniform, fixed-size reservoir sample.

    Returns one row: ``n_sample, n_edges, sampled, estimate``. The estimate is exact until the reservoir is full.
    """
    return _replay_edge_changes(
        ReservoirEstimate(
            spark, output_dir or new_folder(spark, "reservoir"), size, seed
        ),
        data_dir,
    )
