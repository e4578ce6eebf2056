"""Tests for language identification: held-out accuracy and false-positive correction."""

import numpy as np
import pytest

from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    random_text,
)
from tests.tables import read_rows
from wedgework.llm import queries
from wedgework.llm.language_id import identify_languages, fit_language_filters


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = queries.language_predictions(spark, medium_dir).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.margin <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_corrects_for_false_positives_of_saturated_filter(spark):
    sparse_syllables = ["ßü", "öl", "än"]
    training = [
        (0, random_text(6000, 0), "crowded"),
        (1, random_text(8, 1, sparse_syllables), "sparse"),
    ]
    filters = fit_language_filters(documents(spark, training), slot_bits=12)
    rates = filters.false_positive_rates()
    unseen_masks = filters.masks(
        np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    )[0]
    assert rates[0] > 0.8 and [
        (unseen_masks >> bit & 1).mean() for bit in (0, 1)
    ] == pytest.approx(rates, abs=0.01)
    mixed_text = (
        random_text(400, 2, sparse_syllables)
        + " "
        + random_text(400, 3, list("абвгдежзик"))
    )
    predictions = to_sorted_rows(
        identify_languages(documents(spark, [mixed_text, random_text(200, 4)]), filters)
    )
    assert [row[1] for row in predictions] == ["sparse", "crowded"] and predictions[0][
        2
    ] < rates[0]


def test_supports_more_languages_than_mask_bits(spark):
    alphabets = {
        f"l{n:02}": [chr(0x4E00 + 5 * n + i) for i in range(5)] for n in range(70)
    }
    training = [
        (n, random_text(60, n, letters), lang)
        for n, (lang, letters) in enumerate(alphabets.items())
    ]
    texts = [random_text(20, "new", letters) for letters in alphabets.values()]
    predictions = identify_languages(
        documents(spark, texts),
        fit_language_filters(documents(spark, training), slot_bits=16),
    )
    assert [row[1] for row in to_sorted_rows(predictions)] == list(alphabets)


def test_edge_case_rows(spark):
    result = identify_languages(
        make_edge_case_documents(spark),
        fit_language_filters(make_edge_case_documents(spark)),
    )
    predictions = to_sorted_rows(result)
    assert [row[0] for row in predictions] == [
        row[0] for row in EDGE_CASE_ROWS
    ] and "Exchange" not in get_executed_plan(result)
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0, 0) for doc_id in (1, 2, 3, 10)
    ]
    assert [row[0] for row in predictions if row[1] == "bb"] == [5]


def test_breaks_ties_by_language_frequency(spark):
    filters = fit_language_filters(
        documents(spark, [(0, "same", "aa"), (1, "same", "zz"), (2, "same", "zz")])
    )
    assert [
        row[1]
        for row in to_sorted_rows(
            identify_languages(documents(spark, ["same", "юг"]), filters)
        )
    ] == ["zz", "zz"]


def test_no_usable_training_data(spark):
    filters = fit_language_filters(documents(spark, ["no label"]))
    assert to_sorted_rows(identify_languages(documents(spark, ["words"]), filters)) == [
        (0, "und", 0, 0)
    ]
    assert (
        to_sorted_rows(
            identify_languages(
                documents(spark, []),
                fit_language_filters(documents(spark, [(0, None, "aa")])),
            )
        )
        == []
    )
