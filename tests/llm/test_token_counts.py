"""Tests for token counts against the Hugging Face Tokenizers and SentencePiece unigram encoders."""

import os
import tracemalloc

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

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
from wedgework.llm.token_counts import UnigramCounter, count_tokens


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def full_count(model_path):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    unigram = Unigram(
        [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))],
        model.unk_id(),
        True,
    )
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=14,
    ),
    st.text("ab▁é😀", max_size=24),
    st.booleans(),
)
def test_ties_and_unknown_characters(scores, text, byte_fallback):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256) if byte_fallback]
    unigram = Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)
    assert UnigramCounter(scores, byte_fallback).count(text) == len(
        unigram.tokenize(text)
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("ab▁▁😀", max_size=12), max_size=6))
def test_batching_does_not_merge_spaces_across_text_boundaries(texts):
    scores = {
        "▁": -2.0,
        "▁▁": -1.0,
        "▁▁a": -1.0,
        "▁b": -1.0,
        "a": -2.0,
        "b": -2.0,
        "ab": -3.0,
    }
    unigram = Unigram([("<unk>", 0.0), *scores.items()], 0, False)
    counts = UnigramCounter(scores, byte_fallback=False).count_each(texts)
    assert counts.tolist() == [len(unigram.tokenize(text)) for text in texts]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.from_regex("▁?[abé]{1,3}", fullmatch=True),
        st.integers(-3, -1).map(float),
        max_size=16,
    ),
    st.lists(st.text("abé漢😀\n", min_size=1, max_size=20), min_size=1, max_size=8),
    st.booleans(),
)
def test_batching_handles_ties_and_unknown_characters(pieces, words, byte_fallback):
    scores = {"▁": -1.0, **pieces}
    texts = [f"▁{word}" for word in words]
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256) if byte_fallback]
    unigram = Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count_each(texts)
    assert counts.tolist() == [len(unigram.tokenize(text)) for text in texts]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"abc": -2.0, "d": -1.0, "a": -1.0, "b": -1.0, "cd": -1.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_peak_memory_is_bounded_for_long_text_without_spaces():
    counter = UnigramCounter(
        {"▁": -1.0, "a": -2.0, "b": -2.0, "ab": -1.0}, byte_fallback=True
    )
    text = "ab漢" * 30_000
    tracemalloc.start()
    try:
        assert counter.count(text) == 4 * 30_000 and tracemalloc.get_traced_memory()[
            1
        ] < 8 * len(text)
    finally:
        tracemalloc.stop()


def test_token_totals_match_reference_tokenizer(spark, small_dir, full_count):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    assert to_sorted_rows(queries.token_totals(spark, small_dir)) == sorted(
        (doc_id, full_count(text)) for doc_id, text in rows
    )


def test_counts_edge_case_rows_without_shuffle(spark, model_path, full_count):
    counts_df = count_tokens(make_edge_case_documents(spark), model_path)
    assert to_sorted_rows(counts_df) == [
        (doc_id, full_count(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert (
        "Exchange" not in get_executed_plan(counts_df)
        and to_sorted_rows(count_tokens(documents(spark, []), model_path)) == []
    )


def test_counts_match_sentencepiece_in_unigram_mode(spark, model_path):
    # A later protobuf field overrides an earlier one; these bytes encode "trainer_spec { model_type: UNIGRAM }".
    with open(model_path, "rb") as model_file:
        unigram = sentencepiece.SentencePieceProcessor(
            model_proto=model_file.read() + b"\x12\x02\x18\x01"
        )
    # Keep texts short: this encoder can miss the best path once the cumulative score reaches about -100,000.
    texts = ["<s>", "<0x41>", "tabs\tand", *(random_text(3, n) for n in range(500))]
    assert to_sorted_rows(count_tokens(documents(spark, texts), model_path)) == list(
        enumerate(map(len, unigram.encode(texts)))
    )
