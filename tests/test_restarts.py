"""Tests for keyed result tables, crash recovery and idempotent job reruns."""

import random
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from itertools import chain

import pytest

from tests import brute
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.tables import MONDAY, EDGE_CASE_TABLES, frame, read_rows, write_tables
from wedgework import seeded_draws
from wedgework.jobs import estimates, estimates_sql, feeds, feeds_sql, files_sql
from wedgework.operators import series
from wedgework.operators.incremental import VertexTriangleTable
from wedgework.sources import keyed_table
from wedgework.sources.folders import OwnFolder
from wedgework.sources.keyed_table import KeyedTable
from wedgework.sources.tables import read_table
from wedgework.streaming.lines import LineIngest
from wedgework.streaming.reservoir import ReservoirEstimate
from wedgework.streaming.triangles import ColorEstimates


@contextmanager
def crash_before_commit(table, nth):
    """Fail the ``nth`` write to ``table`` after its data files are written but before its commit marker is."""
    original_mark, write_paths = OwnFolder.mark, []

    def failing_mark(folder, marker):
        if f"/{table}/v" in folder.path:
            write_paths.append(folder.path)
            if len(write_paths) == nth:
                raise RuntimeError("simulated crash")
        original_mark(folder, marker)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(OwnFolder, "mark", failing_mark)
        yield


def list_commit_markers(directory):
    return sorted(directory.rglob(keyed_table.MARKER))


def test_upserts_replays_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    schema = "k bigint, n bigint"
    table = KeyedTable(spark, f"{tmp_path}/odd [name]", schema, ["k"])
    assert to_sorted_rows(table.read()) == [] and table.last_version() is None
    table.upsert(frame(spark, schema, [(1, 10), (2, 20)]), 0)
    table.upsert(frame(spark, schema, [(2, None), (3, 30)]), 1)
    table.upsert(frame(spark, schema, [(1, 99)]), 1)
    assert to_sorted_rows(table.read()) == [(1, 10), (2, None), (3, 30)]
    for _ in range(2):
        table.add(frame(spark, schema, [(1, -3), (1, 1), (4, 5)]), 2)
    assert (
        to_sorted_rows(table.unmerged())
        == to_sorted_rows(table.read())
        == [(1, 8), (2, None), (3, 30), (4, 5)]
    )


def test_compaction_rewrites_only_hot_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    schema = "day bigint, k bigint, n bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["day", "k"], partition="day")
    table.upsert(frame(spark, schema, [(-1, 1, 10), (7, 1, 20), (7, 2, 30)]), 0)
    cold_partition_files = table.unmerged([-1]).inputFiles()
    for version in range(1, 7):
        table.upsert(frame(spark, schema, [(7, 1, version)]), version)
    table.upsert(frame(spark, schema, []), 7)
    assert (
        table.unmerged([-1]).inputFiles() == cold_partition_files
        and table.last_version() == 7
    )
    assert (
        to_sorted_rows(table.unmerged())
        == to_sorted_rows(table.read())
        == [(-1, 1, 10), (7, 1, 6), (7, 2, 30)]
    )


def test_drop_history_preserves_versions_from_previous_runs(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), "id bigint", ["id"]).replace(spark.range(1), 0)
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.replace(spark.range(2), 1)
    table.replace(spark.range(3), 2)
    table.drop_history()
    assert [marker.parent.name[:2] for marker in list_commit_markers(tmp_path)] == [
        "v0",
        "v2",
    ]


def test_resumed_series_runs_only_missing_trials(
    spark, small_dir, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/trials"
    with crash_before_commit("8-colors", 2):
        estimates.resumable_color_trials(spark, small_dir, output_dir=output_dir)
    executed_draws = []
    color_trials = series.color_trials
    monkeypatch.setattr(
        series,
        "color_trials",
        lambda *args: executed_draws.extend(args[2]) or color_trials(*args),
    )
    result = estimates.resumable_color_trials(spark, small_dir, output_dir=output_dir)
    assert [draw.trial for draw in executed_draws] == list(range(8, 16))
    assert_matches_sql(result, estimates_sql.RESUMABLE_COLOR_TRIALS, small_dir)


def test_requests_are_processed_exactly_once_after_crash(spark, odd_dir, tmp_path):
    inputs = [
        read_table(spark, odd_dir, name)
        for name in ("run_requests", "edge_files", "edge_lines", "hash_draws")
    ]
    with crash_before_commit("runs", 2):
        series.process_requests(*inputs, f"{tmp_path}/runs", batch_size=12)
    result = series.process_requests(*inputs, f"{tmp_path}/runs", batch_size=12)
    assert_matches_sql(result, files_sql.REQUESTED_RUNS, odd_dir)
    table = KeyedTable(spark, f"{tmp_path}/runs", series.RUN_SCHEMA, ["request_id"])
    assert table.unmerged().count() == len(EDGE_CASE_TABLES["run_requests"])


def test_merge_resumes_after_crash_and_is_idempotent(spark, odd_dir, tmp_path):
    with crash_before_commit("edges", 3):
        feeds.merge_edge_changes(spark, odd_dir, output_dir=str(tmp_path))
    feeds.merge_edge_changes(spark, odd_dir, output_dir=str(tmp_path))
    markers_before = list_commit_markers(tmp_path)
    result = feeds.merge_edge_changes(spark, odd_dir, output_dir=str(tmp_path))
    assert list_commit_markers(tmp_path) == markers_before
    assert_matches_sql(result, feeds_sql.MERGE_EDGE_CHANGES, odd_dir)
    invalid_ids = {
        (change_id,)
        for change_id, src, dst, kind, event_time, _ in EDGE_CASE_TABLES["edge_changes"]
        if kind not in ("add", "remove")
        or not event_time
        or not brute.simple([(src, dst)])
    }
    quarantine_df = spark.read.parquet(
        *(str(marker.parent) for marker in list_commit_markers(tmp_path / "quarantine"))
    )
    assert set(to_sorted_rows(quarantine_df.select("change_id"))) == invalid_ids


def test_late_arriving_add_does_not_restore_removed_edge(spark, tmp_path):
    days = [MONDAY + timedelta(days=n) for n in range(4)]
    feed = [(1, 2, 1, "remove", days[1], days[1])]
    tables = {"graph_edges": [(1, 2, 0), (2, 3, 0)], "edge_changes": feed}
    feeds.merge_edge_changes(
        spark, write_tables(tmp_path, tables), output_dir=f"{tmp_path}/out"
    )
    feed += [(2, 1, 2, "add", days[0], days[2]), (3, 3, 4, "add", days[0], days[3])]
    merged_df = feeds.merge_edge_changes(
        spark, write_tables(tmp_path, tables), output_dir=f"{tmp_path}/out"
    )
    assert to_sorted_rows(merged_df.select("u", "v")) == [(2, 3), (3, 4)]


def test_update_vertex_triangles_is_idempotent(spark, odd_dir, tmp_path):
    feeds.update_vertex_triangles(spark, odd_dir, str(tmp_path))
    markers_before = list_commit_markers(tmp_path)
    result = feeds.update_vertex_triangles(spark, odd_dir, str(tmp_path))
    assert list_commit_markers(tmp_path) == markers_before
    assert_matches_sql(result, feeds_sql.UPDATE_VERTEX_TRIANGLES, odd_dir)


@pytest.mark.parametrize("cumulative", [False, True])
def test_out_of_order_batches_produce_correct_edges_and_counts(
    spark, tmp_path, cumulative
):
    feed = random.Random(1).sample(
        EDGE_CASE_TABLES["edge_changes"], len(EDGE_CASE_TABLES["edge_changes"])
    )
    initial_edges = brute.simple(EDGE_CASE_TABLES["graph_edges"])
    batch_size = len(feed) // 3 + 1
    for end in (batch_size, 2 * batch_size, 3 * batch_size, 3 * batch_size):
        markers_before = list_commit_markers(tmp_path)
        batch = feed[0 if cumulative else end - batch_size : end]
        data_dir = write_tables(
            tmp_path,
            {"graph_edges": EDGE_CASE_TABLES["graph_edges"], "edge_changes": batch},
        )
        merged_df = feeds.merge_edge_changes(
            spark, data_dir, output_dir=f"{tmp_path}/merged"
        )
        updated_df = feeds.update_vertex_triangles(
            spark, data_dir, f"{tmp_path}/counted"
        )

        edges = brute.apply_changes(initial_edges, feed[:end])
        before, after = brute.triangles(initial_edges), brute.triangles(edges)
        counts = [
            Counter(chain(*triangles))
            for triangles in (before, after - before, before - after, after)
        ]
        assert to_sorted_rows(merged_df.select("u", "v")) == sorted(edges)
        assert to_sorted_rows(updated_df) == sorted(
            (x, *(count[x] for count in counts)) for x in counts[1] | counts[2]
        )
    stored_df = (
        VertexTriangleTable(spark, f"{tmp_path}/counted")
        .counts.read()
        .where("triangles > 0")
    )
    assert dict(to_sorted_rows(stored_df.select("vertex_id", "triangles"))) == counts[3]
    assert (
        list_commit_markers(tmp_path) == markers_before
    ), "the last instalment was a repeat"


@pytest.mark.parametrize("table, nth", [("counts", 2), ("changes", 1)])
def test_interrupted_batch_completes_before_next_batch(
    spark, odd_dir, tmp_path, table, nth
):
    batches = [
        {
            "graph_edges": EDGE_CASE_TABLES["graph_edges"],
            "edge_changes": EDGE_CASE_TABLES["edge_changes"][i::2],
        }
        for i in (0, 1)
    ]
    with crash_before_commit(table, nth):
        feeds.update_vertex_triangles(
            spark, write_tables(tmp_path, batches[0]), f"{tmp_path}/out"
        )
    result = feeds.update_vertex_triangles(
        spark, write_tables(tmp_path, batches[1]), f"{tmp_path}/out"
    )
    assert_matches_sql(result, feeds_sql.UPDATE_VERTEX_TRIANGLES, odd_dir)


@pytest.mark.parametrize(
    "job, table",
    [
        (feeds.stream_change_activity, "hours"),
        (feeds.stream_vertex_triangles, "edges"),
        (feeds.stream_window_triangles, "counts"),
    ],
)
def test_stream_resumes_after_mid_batch_crash(spark, odd_dir, tmp_path, job, table):
    with crash_before_commit(table, 2):
        job(spark, odd_dir, output_dir=str(tmp_path))
    result = job(spark, odd_dir, output_dir=str(tmp_path))
    assert_matches_sql(result, getattr(feeds_sql, job.__name__.upper()), odd_dir)


def test_line_ingest_writes_edges_and_bad_lines_exactly_once_after_crash(
    spark, odd_dir, tmp_path
):
    with crash_before_commit("quarantine", 2):
        feeds.stream_line_ingest(spark, odd_dir, str(tmp_path))
    result = feeds.stream_line_ingest(spark, odd_dir, str(tmp_path))
    assert_matches_sql(result, feeds_sql.STREAM_LINE_INGEST, odd_dir)
    job = LineIngest(spark, str(tmp_path))
    stored_counts = (job.quarantine.unmerged().count(), job.edges.unmerged().count())
    assert to_sorted_rows(result.groupBy().sum("n_bad", "n_edges")) == [stored_counts]


def test_color_stream_stores_only_monochromatic_edges_after_crash(
    spark, odd_dir, tmp_path
):
    with crash_before_commit("edges", 2):
        feeds.stream_color_estimates(spark, odd_dir, output_dir=str(tmp_path))
    result = feeds.stream_color_estimates(spark, odd_dir, output_dir=str(tmp_path))
    assert_matches_sql(result, feeds_sql.STREAM_COLOR_ESTIMATES, odd_dir)
    draws = seeded_draws(5)
    for u, v in to_sorted_rows(
        ColorEstimates(spark, str(tmp_path), 4, draws).edges.unmerged().select("u", "v")
    ):
        assert any(brute.color(u, 4, draw) == brute.color(v, 4, draw) for draw in draws)


def read_added_edges(data_dir):
    return brute.simple(
        row
        for row in read_rows(data_dir, "edge_changes", "src", "dst", "kind")
        if row[2] == "add"
    )


def test_reservoir_estimate_is_exact_below_capacity(spark, odd_dir):
    edges = read_added_edges(odd_dir)
    exact = len(brute.triangles(edges))
    assert to_sorted_rows(feeds.stream_reservoir_estimate(spark, odd_dir)) == [
        (len(edges), len(edges), exact, exact)
    ]


def test_full_reservoir_stays_at_capacity_and_recovers_from_crash(
    spark, medium_dir, tmp_path
):
    with crash_before_commit("estimates", 2):
        feeds.stream_reservoir_estimate(
            spark, medium_dir, 4000, output_dir=str(tmp_path)
        )
    result = feeds.stream_reservoir_estimate(
        spark, medium_dir, 4000, output_dir=str(tmp_path)
    ).first()
    job = ReservoirEstimate(spark, str(tmp_path), 4000)
    edges = read_added_edges(medium_dir)
    sample = brute.simple(to_sorted_rows(job.sample.unmerged()))
    assert result.n_sample == len(sample) == 4000 and sample <= edges
    assert result.sampled == len(brute.triangles(sample))
    assert result.n_edges == pytest.approx(len(edges), rel=0.05)
    assert result.estimate == pytest.approx(len(brute.triangles(edges)), rel=0.25)
    assert job.estimates.read().count() == 3
