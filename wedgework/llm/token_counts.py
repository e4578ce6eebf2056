"""Count the tokens a unigram tokenizer would produce without materializing them.

Aho-Corasick yields vocabulary matches ordered by end position, which is the order Viterbi needs. Each position stores
the best score and its piece count, so no backtracking is required. Short words are processed in vectorized batches of
thousands. Longer input is streamed through a buffer bounded by the length of the longest piece.
"""

from __future__ import annotations

import heapq
import re
from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame

from wedgework.llm.corpus import select_id_and_text
from wedgework.llm.words import (
    TextKernel,
    lengths_to_offsets,
    cached_per_word,
    dictionary_encode_words,
    make_text_udf,
)

# Unigram tokenizers score an unknown character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
# U+2581 represents a space in normalized text.
SPACE = "▁"
CROSS_WORD_PATTERN = re.compile(f"[^{SPACE}]{SPACE}")
# A Viterbi path is a tuple of (score, piece count, whether it ends in an unknown character).
EMPTY_PATH = (0.0, 0, False)
NO_PATH = (-float("inf"), 0, False)
SHORT_WORD_BYTES = 40
WORDS_AT_ONCE = 2_048
REMEMBERED_WORDS = 1 << 19
# The first code points that take one, two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = [0, 0x80, 0x800, 0x10000]


class UnigramCounter:
    """Count the pieces in the highest-scoring segmentation of normalized text.

    Follows the SentencePiece and Hugging Face unigram encoders. A path replaces another only if it scores strictly
    higher, so ties go to the path with the longest final piece. An out-of-vocabulary character is unknown: with
    ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise consecutive unknowns count as one token.
    Scores are summed in double precision, as in Hugging Face.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        if not scores:
            raise ValueError("the vocabulary has no pieces")
        self._matcher = _build_automaton(enumerate(scores))
        self._run_matcher = _build_automaton(
            (i, piece)
            for i, piece in enumerate(scores)
            if len(piece) > 1 or piece == SPACE
        )
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = len(scores)
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._pieces = [
            *((len(piece), score, False) for piece, score in scores.items()),
            (1, unknown_score, True),
        ]
        self._lengths, self._scores, _ = map(np.array, zip(*self._pieces))
        char_piece_ids = {
            ord(piece): piece_id
            for piece_id, piece in enumerate(scores)
            if len(piece) == 1
        }
        self._piece_of_point = np.full(
            max(char_piece_ids, default=0) + 2, self._unknown, np.int32
        )
        self._piece_of_point[list(char_piece_ids)] = list(char_piece_ids.values())
        self._solved = pa.array([], pa.large_string())
        self._solved_counts = np.zeros(0, np.int64)
        self._byte_fallback = byte_fallback
        self._longest_piece = max(map(len, scores))
        self._words_stand_alone = SPACE in scores and not any(
            map(CROSS_WORD_PATTERN.search, scores)
        )
        self._count_word = cached_per_word(self._viterbi)

    def count(self, text: str) -> int:
        """Return the piece count of a single text."""
        return int(self.count_each([text])[0])

    def count_each(self, texts: Sequence[str]) -> np.ndarray:
        """Return the piece count of each text.

        If no piece crosses a word boundary, words are independent and each distinct word is segmented only once.
        A word includes its leading spaces, and a text's trailing spaces count as a separate word.
        """
        if not self._words_stand_alone:
            return np.fromiter(map(self._viterbi, texts), np.int64, len(texts))
        parts = pc.split_pattern(pa.array(texts, pa.large_string()), SPACE)
        (codes, unique_words), offsets = (
            dictionary_encode_words(parts.flatten()),
            parts.offsets.to_numpy(),
        )
        n_bytes = pc.binary_length(unique_words).to_numpy()
        is_word_end = (n_bytes > 0)[codes]
        is_word_end[offsets[1:] - 1] = True
        ends = np.flatnonzero(is_word_end)
        codes = codes[ends]
        n_spaces = np.diff(ends, prepend=-1)
        first_words = np.searchsorted(ends, offsets[:-1])
        n_spaces[first_words] -= 1

        is_batchable = (n_spaces == 1) & (
            (n_bytes > 0) & (n_bytes <= SHORT_WORD_BYTES)
        )[codes]
        batchable_codes = np.flatnonzero(np.bincount(codes[is_batchable]))
        counts_by_code = np.zeros(len(unique_words), np.int64)
        counts_by_code[batchable_codes] = self._count_short(
            unique_words.take(batchable_codes)
        )
        n_pieces = counts_by_code[codes]
        for i in np.flatnonzero(~is_batchable):
            n_pieces[i] = self._count_word(
                SPACE * int(n_spaces[i]) + unique_words[codes[i]].as_py()
            )
        return np.add.reduceat(n_pieces, first_words)

    def _count_short(self, words: pa.Array) -> np.ndarray:
        """Return the piece counts of distinct words, each prefixed with one space.

        The cache keeps the first words seen, since frequent words tend to appear early.
        """
        cache_idx = pc.index_in(words, self._solved).fill_null(-1).to_numpy().copy()
        uncached = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._solved) + np.arange(len(uncached))
        batches = (
            uncached[i : i + WORDS_AT_ONCE].to_numpy(False).tolist()
            for i in range(0, len(uncached), WORDS_AT_ONCE)
        )
        counts = np.concatenate(
            [self._solved_counts, *map(self._viterbi_together, batches)]
        )
        if len(self._solved) < REMEMBERED_WORDS:
            self._solved, self._solved_counts = (
                pa.concat_arrays([self._solved, uncached]),
                counts,
            )
        return counts[cache_idx]

    def _viterbi_together(self, words: list[str]) -> np.ndarray:
        """Run a vectorized ``_viterbi``, prefixing each word with a space and advancing one character per step."""
        text = SPACE + SPACE.join(words)
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        offsets = lengths_to_offsets(lengths)
        max_piece_len = min(self._longest_piece, lengths.max())

        # Each row holds the scores of the pieces ending at one character, ordered longest first to break ties.
        end_pos, piece_ids = (
            np.fromiter(chain.from_iterable(self._run_matcher.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        lattice = np.full((len(text), max_piece_len), -np.inf)
        char_piece_ids = self._piece_of_point.take(code_points, mode="clip")
        lattice[end_pos, max_piece_len - self._lengths[piece_ids]], lattice[:, -1] = (
            self._scores[piece_ids],
            self._scores[char_piece_ids],
        )
        is_unknown = char_piece_ids == self._unknown
        n_bytes = np.searchsorted(UTF8_LENGTH_BOUNDARIES, code_points, side="right")

        # Each word has an extra state for the empty path, placed before its per-character states.
        score, n_pieces, ends_in_unknown = (
            np.zeros(len(text) + len(words), dtype) for dtype in (float, np.int64, bool)
        )
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths > step)
            piece_lengths = np.arange(min(step + 1, max_piece_len), 0, -1)
            char_idx = offsets[active] + step
            state = char_idx + active + 1
            path_scores = (
                score[state[:, None] - piece_lengths]
                + lattice[char_idx, -len(piece_lengths) :]
            )
            best_idx = path_scores.argmax(axis=1)
            prev_state = state - piece_lengths[best_idx]
            best_is_unknown = is_unknown[char_idx] & (piece_lengths[best_idx] == 1)
            n_added = np.where(
                best_is_unknown,
                (
                    n_bytes[char_idx]
                    if self._byte_fallback
                    else ~ends_in_unknown[prev_state]
                ),
                1,
            )
            score[state], n_pieces[state] = (
                path_scores[np.arange(len(best_idx)), best_idx],
                n_pieces[prev_state] + n_added,
            )
            ends_in_unknown[state] = best_is_unknown
        return n_pieces[offsets[1:] + np.arange(len(words))]

    def _viterbi(self, text: str) -> int:
        # Matches with the same end position come longest first; the stable merge puts an unknown character after them.
        matches = self._matcher.iter(text)
        if not self._characters.issuperset(text):
            unknowns = (
                (pos, self._unknown)
                for pos, char in enumerate(text)
                if char not in self._characters
            )
            matches = heapq.merge(matches, unknowns, key=itemgetter(0))

        # A match ends at every character, so ``best_paths[-1 - n]`` is the best path ending ``n`` characters earlier.
        best_paths = deque([EMPTY_PATH], self._longest_piece + 1)
        current_pos = -1
        for end_pos, piece_id in matches:
            length, piece_score, is_unknown = self._pieces[piece_id]
            if end_pos > current_pos:
                best_paths.append(NO_PATH)
                current_pos = end_pos
            score, n_pieces, ends_in_unknown = best_paths[-1 - length]
            score += piece_score
            if score > best_paths[-1][0]:
                if not is_unknown:
                    n_pieces += 1
                elif self._byte_fallback:
                    n_pieces += len(text[end_pos].encode())
                elif not ends_in_unknown:
                    n_pieces += 1
                best_paths[-1] = (score, n_pieces, is_unknown)
        return best_paths[-1][1]


def token_count(text: Column | str, model_path: str) -> Column:
    """Count the tokens in ``text`` using the pieces, scores and normalizer of a SentencePiece model file.

    Only the process that builds the query plan reads ``model_path``. Unigram segmentation is used regardless of the
    model type, so counts for a BPE model do not follow its merge rules. Control pieces such as ``<s>`` are treated
    as plain text, and no BOS or EOS token is added.
    """
    serialized_model = sentencepiece.SentencePieceProcessor(
        model_file=model_path
    ).serialized_model_proto()
    return make_text_udf(partial(_make_counting_kernel, serialized_model), "bigint")(
        text
    )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id, n_tokens`` for each row, including duplicates, without a shuffle.

    Null or empty texts have 0 tokens, and long texts are not truncated. See ``UnigramCounter`` for tie-breaking. Rows
    with a null ``doc_id`` are dropped, other columns are ignored, and empty input produces no rows.
    """
    return select_id_and_text(docs).select(
        "doc_id", token_count("text", model_path).alias("n_tokens")
    )


def _build_automaton(
    indexed_pieces: Iterable[tuple[int, str]],
) -> ahocorasick.Automaton:
    matcher = ahocorasick.Automaton()
    for piece_id, piece in indexed_pieces:
        matcher.add_word(piece, piece_id)
    matcher.make_automaton()
    return matcher


def _make_counting_kernel(serialized_model: bytes) -> TextKernel:
    model = sentencepiece.SentencePieceProcessor(model_proto=serialized_model)
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    counter = UnigramCounter(scores, byte_fallback=any(map(model.is_byte, ids)))
    return lambda texts: pa.array(
        counter.count_each([model.normalize(text) for text in texts.to_pylist()])
    )
