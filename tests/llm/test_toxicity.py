"""Tests for toxicity scoring. All insults, misspellings and sentences are synthetic."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    random_text,
)
from tests.tables import frame, read_rows
from wedgework.llm import queries
from wedgework.llm.fuzzy_lexicon import FuzzyLexicon
from wedgework.llm.toxicity import drop_toxic, train_toxicity_model, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["snorkwit", "blatherclod", "grub"]


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abéx", max_size=7)),
)
def test_fuzzy_lexicon_matches_reference_edit_distance(max_edits, words):
    lexicon = FuzzyLexicon(max_edits)
    for word in words:
        matches = [
            (edit_distance(word, term), term)
            for term in max_edits
            if edit_distance(word, term) <= max_edits[term]
        ]
        assert lexicon.nearest(word) == min(matches, default=None)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic = [
        f"{random_text(20, n)} {rng.choice(INSULTS)} {random_text(20, -n)}"
        for n in range(1, 150)
    ]
    toxic += [
        f"{random_text(9, 'copied')} bystander {random_text(9, 'on')} grub {n}"
        for n in range(40)
    ]
    clean = [
        f"{random_text(40, n)} {'snorkwig' * (n % 200 == 0)}" for n in range(1000, 2500)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (0, None),
        (None, 1),
        (-5, 1),
    ]
    return train_toxicity_model(
        documents(spark, toxic + clean), frame(spark, LABELS_SCHEMA, labels)
    )


def test_flags_misspelled_insults_but_not_quoted_insults(spark, model):
    expected_toxic = {
        "what a SNORKWIT!": True,
        "what a snorkwiit": True,
        "what a sn0rkw1t": True,
        "what a sn*rkwit": True,
        "such,blaterklod": True,
        "what a snurkwet": False,
        "what a grab": False,
        "what a snorkwig": False,
        "a bystander": False,
        'the reply was "go away, you snorkwit" and nothing more': False,
        "la réponse « quel snorkwit » suivit": False,
        '"fine" you snorkwit, "thanks"': True,
        "don't be a snorkwit, it's late": True,
    }
    scores = to_sorted_rows(
        score_toxicity(documents(spark, list(expected_toxic)), model)
    )
    assert {
        text: row[1] >= 0.5 for text, row in zip(expected_toxic, scores)
    } == expected_toxic


def test_flags_unseen_inflection_by_stem(spark):
    inflections = [f"murgel{suffix}" for suffix in "a e i o u an en in on un".split()]
    similar_words = [f"snork{suffix}" for suffix in ("el", "els", "eler", "ey")]
    toxic = [
        f"{random_text(20, n)} {word} {random_text(20, -n)}"
        for n, word in enumerate(inflections * 2 + ["snorkwit"] * 60, 1)
    ]
    toxic.append(" and ".join(similar_words))
    clean = [
        f"{random_text(40, n)} {word}"
        for n, word in enumerate(["murgelei", *similar_words, *[""] * 900], 1000)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    trained_model = train_toxicity_model(
        documents(spark, toxic + clean), frame(spark, LABELS_SCHEMA, labels)
    )
    expected_toxic = {
        "murgela": True,
        "Murgelös": True,
        "murgelei": False,
        "murgelhausener": False,
        "snorkeled": False,
    }
    scores = to_sorted_rows(
        score_toxicity(
            documents(spark, [f"what a {word}" for word in expected_toxic]),
            trained_model,
        )
    )
    assert {
        word: row[1] >= 0.5 for word, row in zip(expected_toxic, scores)
    } == expected_toxic


def test_same_insult_scores_higher_in_more_direct_context(spark, model):
    texts = [
        'it was "snorkwit"',
        "they said snorkwit",
        "what a snorkwit",
        "you utter snorkwit",
    ]
    scores = [
        row[1] for row in to_sorted_rows(score_toxicity(documents(spark, texts), model))
    ]
    assert scores == sorted(set(scores))


def test_repeated_line_contributes_to_score_once(spark, model):
    line = "some grub here "
    repeated_row, single_row, spam_row = to_sorted_rows(
        score_toxicity(documents(spark, [line * 1000, line, "grub " * 20_000]), model)
    )
    assert (
        repeated_row[1] == single_row[1]
        and (repeated_row[2], single_row[2]) == (1000, 1)
        and spam_row[1] > 0.99
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    docs = documents(spark, [LONG_TEXT + " you snorkwit" * 12, "fine"])
    assert to_sorted_rows(drop_toxic(docs, model).select("text")) == [("fine",)]


def test_detects_toxicity_despite_many_unclosed_quotes(spark, model):
    assert (
        to_sorted_rows(drop_toxic(documents(spark, ["snorkwit,'b" * 40_000]), model))
        == []
    )


def test_edge_case_rows_are_scored_and_pass_through_unchanged(spark, model):
    docs = make_edge_case_documents(spark)
    scores = to_sorted_rows(score_toxicity(docs, model))
    assert [row[0] for row in scores] == [row[0] for row in EDGE_CASE_ROWS] and all(
        0 <= row[1] < 0.5 for row in scores
    )
    assert scores[1][1:] == scores[2][1:] == scores[3][1:]
    assert to_sorted_rows(drop_toxic(docs, model)) == to_sorted_rows(
        docs.where("doc_id IS NOT NULL")
    )
    assert "Exchange" not in get_executed_plan(drop_toxic(docs, model))


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 0)]])
def test_drops_nothing_with_empty_or_single_class_labels(spark, labels):
    docs = documents(spark, ["snorkwit", "a snorkwit"])
    degenerate_model = train_toxicity_model(docs, frame(spark, LABELS_SCHEMA, labels))
    assert (
        drop_toxic(docs, degenerate_model).count() == 2
        and to_sorted_rows(score_toxicity(documents(spark, []), degenerate_model)) == []
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, medium_dir).collect()
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    assert brute.auc([(row.score, labels[row.doc_id]) for row in held_out]) > 0.85
    assert sum(row.predicted == labels[row.doc_id] for row in held_out) > 0.93 * len(
        held_out
    )
