"""Tests for SimHash grouping against a brute-force reference, and for Golay key collision guarantees."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests import brute
from tests.compare import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.tables import frame, read_rows
from wedgework.llm import queries
from wedgework.llm.golay import GolayDecoder
from wedgework.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)


def simhash(text, shingle_words=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    shingles = [b" ".join(words[start : start + shingle_words]) for start in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=2):
    pairs = combinations(fingerprints.items(), 2)
    similar_pairs = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return brute.components(
        similar_pairs + [(doc_id, doc_id) for doc_id in fingerprints]
    )


def test_fingerprints_within_hamming_distance_two_share_a_key():
    flip_masks = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(a + 1)], np.uint64
    )
    decoder = GolayDecoder()
    for original in [
        np.uint64(0),
        *np.random.default_rng(0).integers(0, 2**64, 200, np.uint64),
    ]:
        original_keys = decoder.keys(np.array([original]))[0]
        assert (
            np.isin(
                decoder.keys(original ^ flip_masks), original_keys[original_keys >= 0]
            )
            .any(axis=1)
            .all()
        )


def test_unrelated_fingerprints_rarely_share_a_key():
    keys = GolayDecoder().keys(
        np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    )
    assert len(np.unique(keys[keys >= 0])) > 0.999 * (keys >= 0).sum()


def test_near_duplicate_groups_match_brute_force(spark, medium_dir):
    fingerprints = {
        doc_id: simhash(text)
        for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text")
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in brute_force_components(fingerprints).items()
    )
    assert to_sorted_rows(queries.near_duplicate_groups(spark, medium_dir)) == expected


@pytest.mark.parametrize(
    "max_distance, bucket_limit", [(2, 1000), (2, 4), (2, 1), (1, 4), (0, 4)]
)
def test_dense_clusters_and_chains_match_brute_force_across_bucket_limits(
    spark, shuffled_joins, max_distance, bucket_limit
):
    rng = random.Random(3)
    random_walk = [0x9E3779B97F4A7C15]
    for _ in range(400):
        parent = rng.choice(random_walk[:1] + random_walk[-3:])
        random_walk.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        )
    fingerprints = dict(
        zip(
            rng.sample(range(-999, 999), len(random_walk)),
            (bits - 2**63 for bits in random_walk),
        )
    )
    fingerprints_df = frame(
        spark, "doc_id bigint, fingerprint bigint", list(fingerprints.items())
    )
    groups_df = group_fingerprints(fingerprints_df, max_distance, bucket_limit)
    assert dict(
        to_sorted_rows(groups_df.select("doc_id", "component_id"))
    ) == brute_force_components(fingerprints, max_distance)


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_edge_case_rows_match_brute_force(spark, shingle_words):
    fingerprints = {
        doc_id: simhash(text, shingle_words) for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    actual = to_sorted_rows(
        group_near_duplicates(make_edge_case_documents(spark), shingle_words)
    )
    labels = brute_force_components(fingerprints)
    assert [(i, bits % 2**64, label) for i, bits, label, _ in actual] == [
        (i, fingerprints[i], labels[i]) for i in fingerprints
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_rows(deduplicated_df) == to_sorted_rows(
        docs.where(f"doc_id NOT IN (2, 3, 7, {2**63 - 1})").distinct()
    )


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert to_sorted_rows(drop_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError):
        group_near_duplicates(documents(spark, []), max_distance=3)
