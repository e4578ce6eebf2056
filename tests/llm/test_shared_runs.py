"""Tests for the exact shared-run search against a brute-force reference."""

from itertools import chain, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wedgework.llm import shared_runs
from wedgework.llm.words import lengths_to_offsets

TEXTS = st.lists(st.lists(st.integers(0, 3), max_size=30), max_size=5)
PHRASES = st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=12), max_size=5)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(TEXTS, PHRASES, st.integers(1, 5))
def test_finds_each_maximal_run_exactly_once(texts, phrases, min_words):
    expected = [
        [text_idx, phrase_idx, i, length]
        for (text_idx, text), (phrase_idx, phrase) in product(
            enumerate(texts), enumerate(phrases)
        )
        for i, j in product(range(len(text)), range(len(phrase)))
        if not (i and j and text[i - 1] == phrase[j - 1])
        if (length := len(commonprefix([text[i:], phrase[j:]])))
        >= min(len(phrase), min_words)
    ]
    codes = np.fromiter(chain(*texts), np.int32)
    offsets = lengths_to_offsets([len(text) for text in texts])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shared_runs, "PAIRS_AT_ONCE", 7)
        batches = shared_runs.SharedRunFinder.of(phrases, min_words).find(
            codes, offsets
        )
        assert sorted(run for batch in batches for run in batch.tolist()) == sorted(
            expected
        )
