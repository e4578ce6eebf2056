"""Test streaming jobs against a source that receives new files while the query runs."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.compare import to_sorted_rows
from tests.tables import MONDAY, arrow_table
from wedgework.sources.tables import SCHEMAS
from wedgework.streaming.activity import HourlyActivity
from wedgework.streaming.triangles import VertexTriangles, WindowTriangles

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture
def follow(spark, tmp_path):
    """Yield a job starter, whose returned function sends ``id, src, dst, kind, hour`` changes and collects the result."""
    input_dir, queries = tmp_path / "inbox", []
    input_dir.mkdir()

    def start_job(job):
        query = job.start(
            spark.readStream.schema(SCHEMAS["edge_changes"]).parquet(str(input_dir))
        )
        queries.append(query)

        def send_batch(*changes):
            rows = [
                (*change, MONDAY + timedelta(hours=hour), MONDAY)
                for *change, hour in changes
            ]
            pq.write_table(
                arrow_table(SCHEMAS["edge_changes"], rows), tmp_path / "next"
            )
            (tmp_path / "next").rename(input_dir / f"{changes[0][0]}.parquet")
            query.processAllAvailable()
            return to_sorted_rows(job.result())

        return send_batch

    yield start_job
    for query in queries:
        query.stop()


def test_counts_are_correct_after_each_batch(spark, tmp_path, follow):
    send_batch = follow(VertexTriangles(spark, f"{tmp_path}/out"))
    triangle = [(1, 1, 2, "add", 0), (2, 2, 3, "add", 0), (3, 3, 1, "add", 0)]
    assert send_batch(*triangle) == [(1, 2, 1), (2, 2, 1), (3, 2, 1)]
    assert send_batch((4, 1, 3, "remove", 5)) == [(1, 1, 0), (2, 2, 0), (3, 1, 0)]
    late_add = (5, 1, 3, "add", 4)
    assert send_batch(late_add, (6, 2, 3, "remove", 6)) == [(1, 1, 0), (2, 1, 0)]


def track_scanned_files(monkeypatch, table):
    """Return a list that records the input files of each subsequent scan of the table."""
    scans, read_unmerged = [], table.unmerged
    monkeypatch.setattr(
        table,
        "unmerged",
        lambda partitions: scans.append(read_unmerged(partitions).inputFiles())
        or read_unmerged(partitions),
    )
    return scans


def test_single_day_batch_reads_only_its_three_windows(
    spark, tmp_path, follow, monkeypatch
):
    job = WindowTriangles(spark, f"{tmp_path}/out")
    send_batch = follow(job)
    scans = track_scanned_files(monkeypatch, job.edges)
    send_batch(*((day, day, day + 1, "add", 24 * day) for day in range(10)))
    assert [row[2] for row in send_batch((99, 4, 6, "add", 24 * 5))] == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    monday_epoch_day = int(MONDAY.timestamp()) // 86_400
    assert {path.split("/")[-2] for path in scans[-1]} == {
        f"part={monday_epoch_day + day}" for day in (3, 4, 5)
    }


def test_batch_reads_only_buckets_of_its_vertices(spark, tmp_path, follow, monkeypatch):
    job = VertexTriangles(spark, f"{tmp_path}/out", n_buckets=32)
    send_batch = follow(job)
    scans = track_scanned_files(monkeypatch, job.edges)
    send_batch(*((x, x, x + 1, "add", 0) for x in range(200)))
    assert [row for row in send_batch((999, 50, 52, "add", 1)) if row[2]] == [
        (50, 3, 1),
        (51, 2, 1),
        (52, 3, 1),
    ]
    assert len({path.split("/")[-2] for path in scans[-1]}) <= 2
    with pytest.raises(ValueError, match="buckets"):
        VertexTriangles(spark, f"{tmp_path}/out", n_buckets=8)


@pytest.mark.parametrize(
    "chosen, suffix", [(None, "changelog"), (HDFS_STATE_STORE_PROVIDER, "delta")]
)
def test_late_row_updates_hourly_window_in_rocksdb_or_configured_state_store(
    spark, tmp_path, follow, chosen, suffix
):
    if chosen:
        spark.conf.set(STATE_STORE_PROVIDER_KEY, chosen)
    send_batch = follow(HourlyActivity(spark, f"{tmp_path}/out"))
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) == chosen
    spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    first_change = (1, 1, 2, "add", -3)
    assert [row[1:] for row in send_batch(first_change, (2, 1, 2, "remove", 0))] == [
        (1, 0, 2, 1),
        (0, 1, 2, 0),
    ]
    assert [row[1:] for row in send_batch((3, 2, 3, "add", -3), first_change)] == [
        (2, 0, 3, 2),
        (0, 1, 2, 0),
    ]
    assert list((tmp_path / "out" / "progress" / "state").rglob(f"*.{suffix}"))
