"""Substring deduplication: remove long word sequences that already appear in an earlier document.

A single FM-index cannot hold a corpus, and querying every shard with every document would be quadratic, so windows
are partitioned by content. A window's *anchor* is the minimum hash of its short shingles (its minimizer). Identical
windows have the same anchor and go to the same shard. Adjacent windows usually share an anchor and are grouped into
one *passage*.

1. Split the texts into passages, keeping only hashes. Skip anchors that occur in just one document.
2. Deduplicate passages, so each is fetched and indexed once regardless of its number of copies.
3. In each shard, build the index and query it with the passages to compute their matching statistics.
4. Join the matched windows back to every occurrence and remove them from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.llm.corpus import select_id_and_text
from wedgework.llm.fm_index import FMIndex
from wedgework.llm.words import (
    lengths_to_offsets,
    hash_words,
    join_words,
    dictionary_encode_words,
    mix64,
    split_batches,
    expand_ranges,
    split_words,
)
from wedgework.plans.checkpoints import Sized, store, store_table
from wedgework.plans.groups import aggregate
from wedgework.plans.joins import HotKeys, skew_join, shuffle_partitions

ANCHOR_WORDS = 8
# A passage's matched windows are stored as a bitmask in a single bigint.
PASSAGE_WINDOWS = 63
SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)

ROW_KEY = ["doc_id", "version"]
PASSAGE_KEY = ["anchor", "content"]
OCCURRENCE_SCHEMA = "doc_id bigint, version int, start int, n_windows int, anchor bigint, content bigint"
PASSAGE_TEXT_SCHEMA = (
    "anchor bigint, content bigint, first_doc bigint, last_doc bigint, words string"
)
MATCH_SCHEMA = (
    "anchor bigint, content bigint, first_doc bigint, in_first bigint, in_later bigint"
)
RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start bigint, end bigint>>, text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shard_words: int = 200_000,
    max_variants: int = 1_000,
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id, n_words, n_removed, removed, text`` for each row of ``docs``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of a
    sequence of ``window`` words that also appears in the original text of a document with a smaller ``doc_id``.
    ``removed`` lists those spans as ``start:end`` word offsets, and ``text`` is the remaining words joined by spaces.
    First occurrences, repeats found only within one document and texts shorter than a window are therefore kept.
    Rows sharing a ``doc_id`` are not deduplicated against each other, and each gets its own result. Null or empty
    texts have no words, and long texts are not truncated. Rows with a null ``doc_id`` are dropped, other columns are
    ignored, and empty input produces no rows.

    Each shard indexes about ``shard_words`` words. An anchor with more than ``max_variants`` distinct passages would
    overload its shard, so its windows are partitioned individually. Neither setting changes the result.
    """
    if min(window, shard_words, max_variants) < 1:
        raise ValueError("window, shard_words and max_variants must be at least 1")
    texts = select_id_and_text(docs).withColumn("version", F.hash("text"))
    occurrences = _find_candidate_occurrences(texts, window)
    passages = store(
        aggregate(
            occurrences,
            [*PASSAGE_KEY, "n_windows"],
            first="min(struct(doc_id, version, start))",
            last_doc="max(doc_id)",
            n_places="count(1)",
        ),
        n_words=f"nvl(sum(n_windows + {window - 1}), 0)",
    )
    anchor_stats = aggregate(
        passages.frame, ["anchor"], n_variants="count(1)", n_windows="sum(n_windows)"
    )
    skewed_anchors = store(
        anchor_stats.where(f"n_variants > {max_variants}"),
        n_words=f"nvl(sum(n_windows), 0) * {window}",
    )

    def get_shard_count(sized_frame: Sized) -> int:
        return max(
            sized_frame.metrics["n_words"] // shard_words + 1,
            shuffle_partitions(docs.sparkSession),
        )

    # Passage lookup and span removal run in the same query plan, so they reuse a single shuffle of the texts.
    repartitioned = texts.repartition(*ROW_KEY)
    hot_anchors = HotKeys(skewed_anchors.frame, ["anchor"], weight="n_variants")
    regular_passages = skew_join(
        passages.frame,
        skewed_anchors.select("anchor"),
        ["anchor"],
        "left_anti",
        hot_anchors,
    )
    matches = _find_duplicate_windows(
        _fetch_passage_text(repartitioned, regular_passages, window),
        window,
        get_shard_count(passages),
    )
    if skewed_anchors.n_rows:
        skewed_passages = skew_join(
            passages.frame,
            skewed_anchors.select("anchor"),
            ["anchor"],
            "left_semi",
            hot_anchors,
        )
        matches = matches.unionByName(
            _find_duplicates_by_window_hash(
                _fetch_passage_text(repartitioned, skewed_passages, window),
                window,
                get_shard_count(skewed_anchors),
            )
        )

    hot_passages = HotKeys(passages.frame, PASSAGE_KEY, weight="n_places")
    matched_occurrences = skew_join(
        occurrences, passages.with_frame(matches), PASSAGE_KEY, hot=hot_passages
    )
    duplicates = matched_occurrences.selectExpr(
        *ROW_KEY, "start", "if(doc_id = first_doc, in_first, in_later) AS windows"
    )
    duplicates_by_row = aggregate(
        duplicates.where("windows != 0"),
        ROW_KEY,
        repeats="collect_list(struct(start, windows))",
    )
    return repartitioned.join(duplicates_by_row, ROW_KEY, "left").mapInArrow(
        partial(_remove_duplicate_spans, window=window), RESULT_SCHEMA
    )


def _find_candidate_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Return the occurrences of passages whose anchor appears in more than one document."""
    occurrences = store_table(
        texts.mapInArrow(partial(_extract_passages, window=window), OCCURRENCE_SCHEMA)
    )
    anchor_stats = aggregate(
        occurrences.frame,
        ["anchor"],
        shared="min(doc_id) < max(doc_id)",
        n_places="count(1)",
    )
    shared_anchors = store(anchor_stats.where("shared").drop("shared"))
    hot_keys = HotKeys(shared_anchors.frame, ["anchor"], weight="n_places")
    candidates = store(
        skew_join(
            occurrences.frame,
            shared_anchors.select("anchor"),
            ["anchor"],
            "left_semi",
            hot_keys,
        )
    )
    occurrences.release()
    return candidates.frame


def _fetch_passage_text(
    texts: DataFrame, passages: DataFrame, window: int
) -> DataFrame:
    """Fetch each passage's text from the first document that contains it."""
    requests_expr = "collect_list(struct(anchor, content, last_doc, start, n_windows))"
    requests = aggregate(passages.select("*", "first.*"), ROW_KEY, wanted=requests_expr)
    return texts.join(requests, ROW_KEY).mapInArrow(
        partial(_extract_passage_text, window=window), PASSAGE_TEXT_SCHEMA
    )


def _find_duplicate_windows(
    passages: DataFrame, window: int, n_shards: int
) -> DataFrame:
    """Find the windows of each passage that also appear in an earlier document.

    The ``in_first`` bitmask applies to the passage's first document and ``in_later`` to all later ones.
    """
    shards = passages.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    ).groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _find_duplicates_in_shard(shard, window), MATCH_SCHEMA
    )


def _find_duplicates_by_window_hash(
    passages: DataFrame, window: int, n_shards: int
) -> DataFrame:
    """Run ``_find_duplicate_windows`` with each window as a separate passage, anchored by its own hash.

    This distributes distinct windows evenly across shards.
    """
    tokenized = passages.selectExpr(
        "struct(anchor, content, first_doc, last_doc) AS whole",
        "split(words, ' ') AS list",
    )
    windows_expr = f"transform(sequence(1, size(list) - {window - 1}), at -> array_join(slice(list, at, {window}), ' '))"
    windows = tokenized.selectExpr(
        "whole", f"posexplode({windows_expr}) AS (window_no, words)"
    ).selectExpr("*", "xxhash64(words) AS anchor", "xxhash64(0, words) AS content")
    unique_windows = aggregate(
        windows,
        [*PASSAGE_KEY, "words"],
        first_doc="min(whole.first_doc)",
        last_doc="max(whole.last_doc)",
    )
    # Many passages may share a window. Adaptive query execution splits the resulting skewed join partitions.
    matches = windows.drop("words").join(
        _find_duplicate_windows(unique_windows, window, n_shards), PASSAGE_KEY
    )
    mask_template = (
        "bit_or(shiftleft(if(whole.{} = first_doc, in_first, in_later), window_no))"
    )
    merged = aggregate(
        matches,
        ["whole"],
        in_first=mask_template.format("first_doc"),
        in_later=mask_template.format("last_doc"),
    )
    return merged.select(
        "whole.anchor", "whole.content", "whole.first_doc", "in_first", "in_later"
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = split_words(batch["text"])
        n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
        if not n_windows.any():
            continue
        hashes, starts = hash_words(words), expand_ranges(offsets[:-1], n_windows)
        anchors = _window_anchors(hashes, window)[starts]

        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_run_start[lengths_to_offsets(n_windows[n_windows > 0])[:-1]] = True
        window_idx = np.arange(len(starts))
        first_windows = np.flatnonzero(
            (window_idx - np.maximum.accumulate(window_idx * is_run_start))
            % PASSAGE_WINDOWS
            == 0
        )
        sizes = np.diff(first_windows, append=len(starts))
        starts = starts[first_windows]

        spans = zip(starts.tolist(), (starts + sizes + window - 1).tolist())
        content_hashes = np.array(
            [xxhash.xxh3_64_intdigest(hashes[start:end]) for start, end in spans],
            np.uint64,
        )
        row_idx = np.searchsorted(offsets, starts, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "version": batch["version"].take(row_idx),
                "start": (starts - offsets[row_idx]).astype(np.int32),
                "n_windows": sizes.astype(np.int32),
                "anchor": anchors[first_windows].view(np.int64),
                "content": content_hashes.view(np.int64),
            }
        )


def _window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum shingle hash of the window starting at each word."""
    shingle_words = min(ANCHOR_WORDS, (window + 1) // 2)
    shingles = hashes
    for offset in range(1, shingle_words):
        shingles = shingles[:-1] * SHINGLE_BASE + hashes[offset:]
    min_hashes = mix64(shingles)
    width = 1
    n_shingles = window - shingle_words + 1
    while step := min(width, n_shingles - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def _extract_passage_text(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = split_words(batch["text"])
        requests = batch["wanted"].flatten()
        row_idx = pc.list_parent_indices(batch["wanted"]).to_numpy()
        lengths = requests.field("n_windows").to_numpy() + window - 1
        passage_words = words.take(
            expand_ranges(
                offsets[row_idx] + requests.field("start").to_numpy(), lengths
            )
        )
        yield pa.record_batch(
            {
                "anchor": requests.field("anchor"),
                "content": requests.field("content"),
                "first_doc": batch["doc_id"].take(row_idx),
                "last_doc": requests.field("last_doc"),
                "words": join_words(passage_words, lengths_to_offsets(lengths)),
            }
        )


def _find_duplicates_in_shard(shard: pa.Table, window: int) -> pa.Table:
    words, offsets = split_words(shard["words"].combine_chunks())
    symbols = dictionary_encode_words(words)[0] + 1
    first_doc = shard["first_doc"].to_numpy()
    index = FMIndex(symbols, offsets, first_doc)

    # Query each passage once for its first document, and once more for all later documents combined.
    multi_doc_idx = np.flatnonzero(shard["last_doc"].to_numpy() > first_doc)
    query_passages = np.concatenate([np.arange(len(shard)), multi_doc_idx])
    lengths = np.diff(offsets)[query_passages]
    query_symbols = symbols[expand_ranges(offsets[query_passages], lengths)]
    query_offsets = lengths_to_offsets(lengths)
    doc_id_cutoffs = np.concatenate([first_doc, first_doc[multi_doc_idx] + 1])
    match_starts = np.flatnonzero(
        index.matching_statistics(query_symbols, query_offsets, doc_id_cutoffs, window)
        >= window
    )

    query_idx = np.searchsorted(query_offsets, match_starts, side="right") - 1
    window_masks = np.zeros(len(query_passages), np.int64)
    np.add.at(window_masks, query_idx, 1 << match_starts - query_offsets[query_idx])
    in_first = window_masks[: len(shard)]
    in_later = np.zeros(len(shard), np.int64)
    in_later[multi_doc_idx] = window_masks[len(shard) :]
    keys = {name: shard[name] for name in (*PASSAGE_KEY, "first_doc")}
    return pa.table({**keys, "in_first": in_first, "in_later": in_later}).filter(
        (in_first | in_later) != 0
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = split_words(batch["text"])
        duplicates = batch["repeats"].flatten()
        row_idx = pc.list_parent_indices(batch["repeats"]).to_numpy()
        bits = np.unpackbits(
            duplicates.field("windows").to_numpy().astype("<i8").view(np.uint8),
            bitorder="little",
        )
        passage_idx, window_idx = np.divmod(np.flatnonzero(bits), 64)
        window_starts = np.sort(
            (offsets[row_idx] + duplicates.field("start").to_numpy())[passage_idx]
            + window_idx
        )

        # Merge overlapping or adjacent windows within the same text into a single span.
        row_idx = np.searchsorted(offsets, window_starts, side="right") - 1
        is_span_start = (np.diff(row_idx, prepend=-1) > 0) | (
            np.diff(window_starts, prepend=0) > window
        )
        row_idx = row_idx[is_span_start]
        start = window_starts[is_span_start]
        end = window_starts[np.roll(is_span_start, -1)] + window
        keep_mask = np.ones(len(words), bool)
        keep_mask[expand_ranges(start, end - start)] = False
        output_offsets = lengths_to_offsets(keep_mask)[offsets]

        spans = pa.StructArray.from_arrays(
            [start - offsets[row_idx], end - offsets[row_idx]], ["start", "end"]
        )
        span_offsets = lengths_to_offsets(
            np.bincount(row_idx, minlength=len(batch))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - output_offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "text": join_words(words.filter(keep_mask), output_offsets),
            }
        )
