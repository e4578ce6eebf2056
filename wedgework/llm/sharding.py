"""Bin-pack documents into shards without splitting any group across shards.

Group sizes and ranks are computed in Spark. Only the size histogram is collected and packed, and the resulting runs
map rank ranges to shards. The result is equivalent to running best-fit-decreasing over all groups at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.llm.bin_packing import Packing, best_fit_decreasing, pack_into_bins
from wedgework.llm.corpus import select_id_and_text, drop_null_ids, passthrough_columns
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate
from wedgework.plans.joins import HotKeys, skew_join
from wedgework.plans.ordering import add_row_numbers_sorted

DEFAULT_GROUP_EXPR = "nvl(text, '')"
# Group sizes are rounded up to this many significant bits. This keeps sizes below 16 KiB exact, wastes at most
# 0.013% of a shard, and keeps the histogram under 420,000 rows for any corpus.
SIZE_BITS = 14


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    n_shards: int | None = None,
    group: str = DEFAULT_GROUP_EXPR,
) -> DataFrame:
    """Return the manifest ``doc_id, group_key, size, text_crc32, shard, slot``, with one row per row of ``docs``.

    Pass either ``capacity`` (bytes per shard) to get as few shards as best fit allows, or ``n_shards`` to get at most
    that many shards of nearly equal size. ``group`` is a SQL expression over ``docs``; rows with the same value,
    including null, share a shard. A group that exceeds the capacity gets its own shard. A row's size is its text's
    length in UTF-8 bytes plus one for a separator, so a null or empty text has size 1 and checksum 0.

    Slots are zero-based within each shard, ordered by group and then by ``doc_id``. Each duplicate row counts toward
    the size and gets its own slot. Groups of equal size are packed in key order. Text is never shuffled, regardless of
    length. Rows with a null ``doc_id`` are dropped, other columns are ignored, and empty input produces no shards.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError("give either a capacity or a number of shards, of at least 1")
    with_sizes = select_id_and_text(docs, _group_key(group)).selectExpr(
        "doc_id",
        "group_key",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
    )
    doc_metadata = store(with_sizes).frame

    shift_expr = f"greatest(length(bin(sum(size))) - {SIZE_BITS}, 0)"
    rounded_size_expr = (
        f"shiftleft(shiftright(sum(size) - 1, {shift_expr}) + 1, {shift_expr})"
    )
    groups = store(
        aggregate(
            doc_metadata,
            ["group_key"],
            minus_size=f"-{rounded_size_expr}",
            n_members="count(1)",
        )
    ).frame
    size_counts = groups.groupBy("minus_size").count().toArrow().sort_by("minus_size")
    histogram = [
        (-negated_size, n) for negated_size, n in zip(*size_counts.to_pydict().values())
    ]
    packing = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else pack_into_bins(histogram, n_shards)
    )

    ranked = add_row_numbers_sorted(groups, ["minus_size", "group_key"], "rank")
    assignments = store(
        ranked.select(
            "group_key",
            "n_members",
            _shard_for_rank(F.col("rank"), packing).alias("shard"),
        )
    )
    hot_keys = HotKeys(assignments.frame, ["group_key"], weight="n_members")
    sharded = skew_join(
        doc_metadata,
        assignments.select("group_key", "shard"),
        ["group_key"],
        hot=hot_keys,
    )
    numbered = add_row_numbers_sorted(
        sharded, ["shard", "group_key", "doc_id"], "row_no"
    )

    shard_sizes = aggregate(assignments.frame, ["shard"], n_rows="sum(n_members)")
    offsets = store(
        shard_sizes.selectExpr(
            "*", "sum(n_rows) OVER (ORDER BY shard) - n_rows AS first_row"
        )
    )
    with_offsets = skew_join(
        numbered,
        offsets,
        ["shard"],
        hot=HotKeys(offsets.frame, ["shard"], weight="n_rows"),
    )
    return with_offsets.selectExpr(
        *doc_metadata.columns, "shard", "row_no - first_row AS slot"
    )


def shard_documents(
    docs: DataFrame,
    capacity: int | None = None,
    n_shards: int | None = None,
    group: str = DEFAULT_GROUP_EXPR,
) -> DataFrame:
    """Add ``shard`` and ``slot`` from ``assign_shards`` to ``docs``, replacing existing columns with those names."""
    manifest = assign_shards(docs, capacity, n_shards, group)
    join_keys = ["doc_id", "group_key"]
    assignments = aggregate(
        manifest, join_keys, shard="min(shard)", first_slot="min(slot)"
    )
    payload = F.struct(*passthrough_columns(docs, "shard", "slot")).alias("payload")
    keyed = drop_null_ids(docs).select(
        F.expr("bigint(doc_id) AS doc_id"), _group_key(group), payload
    )
    # Duplicate rows get consecutive slots. This window reuses the join's partitioning and sort order.
    slot_offset = (
        F.row_number().over(Window.partitionBy(*join_keys).orderBy("doc_id")) - 1
    )
    return keyed.join(assignments, join_keys).select(
        "payload.*", "shard", (F.col("first_slot") + slot_offset).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``shard_documents`` output as Parquet partitioned by shard, with file names that sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _group_key(group: str) -> Column:
    """Return a 128-bit hash of the value of ``group``, or empty binary if it is null."""
    return F.expr(f"nvl(unhex(left(sha2(string({group}), 256), 32)), X'') AS group_key")


def _shard_for_rank(rank: Column, packing: Packing) -> Column:
    run_ends = np.cumsum(packing.run_lengths)
    run_bins = np.array(packing.run_bins, np.int32)

    def lookup_shards(ranks: pa.Array) -> pa.Array:
        return pa.array(
            run_bins[np.searchsorted(run_ends, ranks.to_numpy(), side="right")]
        )

    return F.arrow_udf(lookup_shards, "int")(rank)
