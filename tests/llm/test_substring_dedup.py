"""Tests for the FM-index and substring deduplication against brute-force references."""

import hashlib
import random
from itertools import groupby

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    NULL_ID_ROW,
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    random_text,
)
from tests.tables import read_rows
from wedgework.llm import queries, queries_sql
from wedgework.llm.fm_index import FMIndex
from wedgework.llm.substring_dedup import remove_repeated_passages
from wedgework.llm.words import lengths_to_offsets


def passages_with_owners(max_symbol):
    return st.lists(
        st.tuples(
            st.lists(st.integers(1, max_symbol), max_size=30), st.integers(-2, 3)
        ),
        min_size=1,
    )


def as_arrays(passages):
    sequences, owners = zip(*passages)
    return (
        np.array(sum(sequences, []), np.int32),
        lengths_to_offsets([len(symbols) for symbols in sequences]),
        np.array(owners),
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(passages_with_owners(3), passages_with_owners(5))
def test_matching_statistics(indexed_passages, query_passages):
    def longest_match_length(suffix, query_owner):
        earlier_texts = [
            bytes(symbols) for symbols, owner in indexed_passages if owner < query_owner
        ]
        return max(
            (
                n
                for n in range(len(suffix) + 1)
                if any(bytes(suffix[:n]) in text for text in earlier_texts)
            ),
            default=0,
        )

    expected = [
        longest_match_length(symbols[start:], query_owner)
        for symbols, query_owner in query_passages
        for start in range(len(symbols))
    ]
    assert (
        FMIndex(*as_arrays(indexed_passages))
        .matching_statistics(*as_arrays(query_passages))
        .tolist()
        == expected
    )


def brute_force_dedup(rows, window):
    tokenized = sorted(
        (doc_id, (text or "").encode().split()) for doc_id, text, *_ in rows
    )
    first_doc_by_ngram, results = {}, []
    for doc_id, words in tokenized:
        removed_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    b" ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed_mask.__getitem__)
            if is_removed
        ]
        deduplicated_text = b" ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        ).decode()
        results.append(
            (
                doc_id,
                len(words),
                sum(removed_mask),
                [(run[0], run[-1] + 1) for run in runs],
                deduplicated_text,
            )
        )
    return sorted(results)


def found(result):
    return sorted(
        (*row[:3], [tuple(span) for span in row.removed], row.text)
        for row in result.collect()
    )


def test_repeated_passage_report_matches_brute_force_and_sql(spark, medium_dir):
    expected = brute_force_dedup(
        read_rows(medium_dir, "documents", "doc_id", "text"), 50
    )
    digests = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest()) for row in expected
    ]
    report = to_sorted_rows(queries.repeated_passage_report(spark, medium_dir))
    connection = duckdb.connect()
    assert [row[:4] for row in report] == digests
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
    )
    assert report == sorted(
        connection.sql(queries_sql.REPEATED_PASSAGE_REPORT).fetchall()
    )


def test_handles_edge_case_rows_and_window_boundaries(spark):
    shared_words = random_text(50, "shared").split()
    rows = [
        *EDGE_CASE_ROWS,
        (20, "\n".join(shared_words)),
        (21, " ".join(["x", *shared_words[:49], "y"])),
        (22, " ".join(shared_words * 2)),
    ]
    rows += [
        (23, LONG_TEXT[300_000:]),
        (24, random_text(60, "own") + " one"),
        (24, random_text(60, "own") + " two"),
    ]
    assert found(
        remove_repeated_passages(documents(spark, [*rows, NULL_ID_ROW]))
    ) == brute_force_dedup(rows, 50)


@pytest.mark.parametrize(
    "window, max_variants", [(1, 1000), (4, 2), (12, 1), (12, 1000), (90, 3)]
)
def test_near_duplicate_clusters_match_brute_force_across_settings(
    spark, shuffled_joins, window, max_variants
):
    rng = random.Random(window)
    original_words = random_text(200, "crowd").split()
    variants = (
        " ".join(f"edit{n}" if rng.random() < 0.01 else word for word in original_words)
        for n in range(80)
    )
    rows = list(
        zip(
            rng.sample(range(-500, 500), 90),
            [*variants, *(random_text(100, n, ["a"]) for n in range(10))],
        )
    )
    result = remove_repeated_passages(
        documents(spark, rows), window, shard_words=3000, max_variants=max_variants
    )
    assert found(result) == brute_force_dedup(rows, window)


def test_documents_are_scanned_once(spark, small_dir, shuffled_joins):
    result = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet"), max_variants=2
    )
    result.collect()
    assert (
        get_executed_plan(result)
        .partition("Initial Plan")[0]
        .count("FileScan parquet [doc_id")
        == 1
    )


@pytest.mark.parametrize("texts", [[], [(0, "short"), (1, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    assert found(
        remove_repeated_passages(documents(spark, texts))
    ) == brute_force_dedup(texts, 50)
