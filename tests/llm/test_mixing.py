"""Tests for temperature mixing: exponent selection and document sampling."""

from collections import Counter, defaultdict
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows
from tests.llm.corpora import documents, make_edge_case_documents
from wedgework.llm import queries
from wedgework.llm.mixing import (
    MixSettings,
    choose_exponent,
    sample_mixture,
    mix_documents,
)

TOKENS = np.array([9000.0, 400.0, 50.0])
N_SOURCES = np.array([1.0, 2.0, 4.0])
SKEWED_ROWS = [
    (n, "w " * (5 + n % 11), None, "big" if n < 900 else "mid" if n < 980 else None)
    for n in range(1000)
]


def weights(exponent):
    unnormalized = np.repeat(TOKENS, N_SOURCES.astype(int)) ** exponent
    return unnormalized / unnormalized.sum()


def test_exponent_meets_target_entropy():
    mix_weights = weights(
        choose_exponent(TOKENS, N_SOURCES, 100, MixSettings(target_entropy=2.0))
    )
    assert -(mix_weights * np.log2(mix_weights)).sum() == pytest.approx(2.0)


def test_max_epochs_overrides_target_entropy():
    mix_weights = weights(
        choose_exponent(
            TOKENS, N_SOURCES, 10_000, MixSettings(target_entropy=2.7, max_epochs=3)
        )
    )
    assert 10_000 * mix_weights[-1] / 50 == pytest.approx(3)


def test_infeasible_targets():
    assert choose_exponent(TOKENS, N_SOURCES, 100, MixSettings(target_entropy=0.1)) == 1
    assert choose_exponent(TOKENS, N_SOURCES, 100, MixSettings(target_entropy=9)) == 0
    with pytest.raises(ValueError, match="max_epochs"):
        choose_exponent(TOKENS, N_SOURCES, 50_000, MixSettings())


def test_samples_fill_each_quota_with_full_epochs_of_permuted_blocks(
    spark, shuffled_joins
):
    by_source = defaultdict(list)
    for sample in (
        sample_mixture(documents(spark, SKEWED_ROWS), MixSettings(block_tokens=60))
        .orderBy("source_offset")
        .collect()
    ):
        by_source[sample.source].append(sample)
    n_docs = Counter(row[3] for row in SKEWED_ROWS)
    assert sum(samples[0].weight for samples in by_source.values()) == pytest.approx(1)
    n_tokens = sum(len(row[1].split()) for row in SKEWED_ROWS)
    assert sum(samples[0].quota for samples in by_source.values()) == pytest.approx(
        n_tokens, abs=2
    )
    for source, samples in by_source.items():
        *offsets, total = accumulate((sample.n_tokens for sample in samples), initial=0)
        assert [sample.source_offset for sample in samples] == offsets
        assert abs(total - samples[0].quota) <= 15 / 2
        blocks = [
            block
            for block, _ in groupby(
                (sample.epoch, sample.block, sample.position) for sample in samples
            )
        ]
        assert len(blocks) == len({block[:2] for block in blocks})
        *full_epochs, last_epoch = (
            [sample.doc_id for sample in epoch]
            for _, epoch in groupby(samples, lambda sample: sample.epoch)
        )
        assert all(
            len(set(ids)) == len(ids) == n_docs[source] for ids in full_epochs
        ) and len(set(last_epoch)) == len(last_epoch)
        assert len(full_epochs) < 4 and all(
            ids[: len(last_epoch)] != last_epoch
            for ids in full_epochs
            if len(last_epoch) > 5
        )
    assert len(by_source["big"]) < 900 and len(by_source[None]) > 40


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, SKEWED_ROWS)
    settings = MixSettings(budget_tokens=2000, block_tokens=60)
    samples = to_sorted_rows(sample_mixture(docs, settings))
    assert samples == to_sorted_rows(sample_mixture(docs.repartition(7), settings))
    assert samples != to_sorted_rows(
        sample_mixture(docs, MixSettings(budget_tokens=2000, block_tokens=60, seed=1))
    )


def test_proportional_mix_samples_each_edge_case_document_once(spark):
    docs = make_edge_case_documents(spark)
    settings = MixSettings(target_entropy=0)
    assert to_sorted_rows(sample_mixture(docs, settings).select("doc_id", "n_tokens"))[
        1:6
    ] == [(1, 0), (3, 0), (4, 1), (5, 6), (6, 90)]
    assert to_sorted_rows(mix_documents(docs, settings)) == to_sorted_rows(
        docs.where("doc_id != 2")
    )


def test_upsampling_repeats_rows_once_per_sample(spark):
    mixed = mix_documents(
        documents(spark, ["a", "b"]), MixSettings(budget_share=3), tokens=F.lit(10)
    )
    assert to_sorted_rows(mixed.select("text")) == [("a",)] * 3 + [("b",)] * 3


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_tokens_returns_no_rows(spark, texts):
    assert to_sorted_rows(mix_documents(documents(spark, texts))) == []


def test_temperature_mix_flattens_source_distribution(spark, medium_dir):
    assert 0 < queries.temperature_mix(spark, medium_dir).first().exponent < 1
