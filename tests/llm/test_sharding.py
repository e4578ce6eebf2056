"""Tests for bin packing against a naive reference implementation, and for document sharding."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.tables import read_rows
from wedgework.llm import bin_packing, queries
from wedgework.llm.sharding import assign_shards, shard_documents, write_shards

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
item_sizes = st.lists(st.integers(1, 60), max_size=120)


def naive_best_fit(sizes, capacity):
    free_space, bins = [], []
    for size in sorted(sizes, reverse=True):
        _, best_bin = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(None, len(free_space)),
        )
        free_space += [capacity] * (best_bin == len(free_space))
        free_space[best_bin] -= size
        bins.append(best_bin)
    return bins


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def assert_valid_manifest(manifest, rows):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert to_sorted_rows(manifest.select("doc_id", "size", "text_crc32")) == expected
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    text_by_id = dict(encoded)
    for shard, slot, doc_id in to_sorted_rows(
        manifest.select("shard", "slot", "doc_id")
    ):
        slots_by_shard[shard].append(slot)
        shards_by_text[text_by_id[doc_id]].add(shard)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def get_shard_sizes(manifest):
    return [size for _, size in to_sorted_rows(manifest.groupBy("shard").sum("size"))]


@HYPOTHESIS_SETTINGS
@given(item_sizes, st.integers(1, 100))
def test_run_length_packing_matches_naive_best_fit(sizes, capacity):
    packing = bin_packing.best_fit_decreasing(histogram(sizes), capacity)
    assert [
        b for n, b in zip(packing.run_lengths, packing.run_bins) for _ in range(n)
    ] == naive_best_fit(sizes, capacity)


@HYPOTHESIS_SETTINGS
@given(item_sizes, st.integers(1, 20))
def test_pack_into_bins_finds_locally_minimal_capacity(sizes, n_bins):
    packing = bin_packing.pack_into_bins(histogram(sizes), n_bins)
    assert packing.n_bins <= n_bins
    assert (
        packing.capacity in [1, *sizes]
        or len(set(naive_best_fit(sizes, packing.capacity - 1))) > n_bins
    )


def test_tree_stays_shallow_with_many_sorted_open_bins():
    assert (
        bin_packing.best_fit_decreasing(histogram(range(1, 20_000)), 20_000).n_bins
        == 10_000
    )


def test_shard_manifest_has_sixteen_balanced_shards(spark, medium_dir):
    manifest = queries.shard_manifest(spark, medium_dir)
    assert_valid_manifest(
        manifest, read_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert len(get_shard_sizes(manifest)) == 16 and max(
        get_shard_sizes(manifest)
    ) < 1.01 * min(get_shard_sizes(manifest))


def test_fixed_capacity_shard_sizes_match_naive_best_fit(
    spark, shuffled_joins, fixed_partitions
):
    texts = [f"{n:03}" + "x" * (n * n % 41) for n in range(400)]
    sizes = sorted((len(text) + 1 for text in texts), reverse=True)
    expected = Counter()
    for size, shard in zip(sizes, naive_best_fit(sizes, 100)):
        expected[shard] += size
    assert get_shard_sizes(
        assign_shards(documents(spark, texts), capacity=100)
    ) == list(expected.values())


def test_skewed_group_leaves_other_shards_balanced(spark, shuffled_joins):
    rows = list(enumerate(["same"] * 300 + [f"{n:04}" for n in range(600)]))
    manifest = assign_shards(documents(spark, rows), n_shards=7)
    assert_valid_manifest(manifest, rows)
    assert get_shard_sizes(manifest) == [1500] + [500] * 6


def test_edge_case_rows_are_written_to_assigned_slots(spark, tmp_path):
    manifest = assign_shards(make_edge_case_documents(spark), n_shards=3)
    assert_valid_manifest(manifest, EDGE_CASE_ROWS)
    write_shards(
        shard_documents(make_edge_case_documents(spark), n_shards=3),
        f"{tmp_path}/shards",
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert to_sorted_rows(
        written_df.select("doc_id", "shard", "slot")
    ) == to_sorted_rows(manifest.select("doc_id", "shard", "slot"))
    assert to_sorted_rows(
        written_df.select("size", "payload", "group_key").distinct()
    ) == [("mine", "mine", "mine")]


def test_supports_custom_group_expression(spark):
    sharded_df = shard_documents(
        make_edge_case_documents(spark), capacity=1, group="source"
    )
    assert (
        sharded_df.select("source", "shard").distinct().count()
        == sharded_df.select("shard").distinct().count()
        == 4
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert to_sorted_rows(shard_documents(documents(spark, []), n_shards=4)) == []
    for kwargs in ({}, {"capacity": 5, "n_shards": 5}, {"n_shards": 0}):
        with pytest.raises(ValueError):
            assign_shards(documents(spark, []), **kwargs)
