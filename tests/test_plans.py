"""Tests for checkpoints, skew joins and global row numbering."""

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows
from tests.tables import frame
from wedgework.plans.checkpoints import SHUFFLE_CLEANUP, Sized, store, store_table
from wedgework.plans.joins import fits_broadcast, skew_join, filter_by_endpoints
from wedgework.plans.ordering import add_row_numbers_sorted
from wedgework.sources.folders import shared_folder


def get_explain_output(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_checkpoints_use_configured_directory(spark):
    checkpoint_dir = shared_folder(spark)
    assert checkpoint_dir == spark.conf.get(
        "spark.checkpoint.dir", checkpoint_dir
    ).rstrip("/")
    assert store_table(spark.range(3)).folder.path.startswith(checkpoint_dir)


def test_cluster_without_checkpoint_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_stored_sizes_include_arrays_and_strings(spark):
    wide_df = spark.range(10).selectExpr(
        "sequence(1, 1000) AS a",
        "repeat('x', 500) AS s",
        "array(sequence(1, 100)) AS n",
    )
    stored = store(wide_df, longest="max(size(a))")
    assert (stored.n_rows, stored.metrics) == (10, {"longest": 1000})
    assert 10 * 9300 <= stored.n_bytes <= 10 * 9500


def test_releasing_table_deletes_only_its_directory(spark):
    retained_table = store_table(spark.range(3))
    released_table = store_table(spark.range(3))
    released_table.release()
    assert not os.path.exists(released_table.folder.path.removeprefix("file:"))
    assert retained_table.frame.count() == 3


@pytest.mark.parametrize("keep", [store, store_table])
def test_checkpointing_cleans_up_upstream_shuffle_files(spark, keep):
    local_dirs = [
        Path(str(java_dir))
        for java_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            name
            for local_dir in local_dirs
            for *_, names in local_dir.walk()
            for name in names
            if "shuffle_" in name
        }

    initial_files = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    stored = keep(spark.range(1000).repartition(3))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert (
        list_shuffle_files() <= initial_files
        and spark.conf.get(SHUFFLE_CLEANUP) == original_setting
    )
    assert to_sorted_rows(stored.frame) == to_sorted_rows(spark.range(1000))


def test_broadcasts_only_tables_within_threshold(spark, capsys):
    small = store(spark.range(10))
    large = Sized(small.frame, 10**9, 10**11, {})
    assert fits_broadcast(small) and not fits_broadcast(large)
    assert "BroadcastHashJoin" in get_explain_output(
        skew_join(spark.range(50), small, ["id"]), capsys
    )
    assert "Broadcast" not in get_explain_output(
        skew_join(spark.range(50), large, ["id"]), capsys
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, shuffled_joins, how):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id ELSE nullif(id % 2, 0) END AS k"
    )
    skewed_df = spark.range(3000).selectExpr("id", key_expr)
    lookup_df = frame(
        spark,
        "k bigint, value string",
        [(7, "a"), (7, "b"), (4, "c"), (None, "d"), (5, "e")],
    )
    assert to_sorted_rows(
        skew_join(skewed_df, store(lookup_df), ["k"], how)
    ) == to_sorted_rows(skewed_df.join(lookup_df, ["k"], how))


def test_hot_key_is_spread_across_partitions(spark, shuffled_joins, fixed_partitions):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS k")
    joined_df = skew_join(skewed_df, store(spark.range(30_000).toDF("k")), ["k"])
    sizes = [
        n
        for _, n in to_sorted_rows(
            joined_df.groupBy(F.spark_partition_id().alias("task")).count()
        )
    ]
    assert sum(sizes) == 30_000 and max(sizes) < 0.2 * 30_000


def test_skew_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), store(spark.range(1)), ["id"], "full")


def test_endpoint_filter_returns_row_once_when_both_endpoints_match(spark):
    edges_df = frame(spark, "u bigint, v bigint", [(1, 2), (2, 3), (3, 4), (0, 1)])
    assert to_sorted_rows(
        filter_by_endpoints(edges_df, store(spark.range(1, 3)), ["u", "v"])
    ) == [(0, 1), (1, 2), (2, 3)]


def test_sorted_row_numbers_are_consecutive_across_partitions(spark, fixed_partitions):
    numbered_rows = to_sorted_rows(
        add_row_numbers_sorted(
            spark.range(5000).selectExpr("xxhash64(id) AS x"), ["x"], "n"
        )
    )
    assert [n for _, n in numbered_rows] == list(range(5000))
