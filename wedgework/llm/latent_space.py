"""TF-IDF passages and their truncated SVD, using distributed randomised subspace iteration (Halko et al. 2011).

A passage is a fixed-length array of term codes. For a vocabulary of size ``n``, code ``n`` is out-of-vocabulary and
``n + 1`` is padding. Term frequency is binary, and word order within a passage is not preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wedgework.llm.words import (
    lengths_to_offsets,
    dictionary_encode_words,
    split_batches,
    expand_ranges,
    split_words,
)

# Passages are sliding windows of two blocks with a stride of one block.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
OVERSAMPLING, POWER_STEPS = 16, 1
# Squared singular values below this fraction of the largest are treated as rounding noise.
EPSILON = 1e-5
PASSAGES_AT_ONCE, TERMS_PER_BAND = 512, 512
TERM_BOUNDARY_PATTERN = r"[^\pL\pM\pN]+|([\p{Han}\p{Hiragana}\p{Katakana}])"


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, but return lowercase alphanumeric terms. Each Han or kana character is a separate term."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), TERM_BOUNDARY_PATTERN, r" \1 ")
    )


def encode_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``split_terms`` output as codes and offsets, normalising and looking up each distinct word only once."""
    words, offsets = split_words(texts)
    word_indices, unique_words = dictionary_encode_words(words)
    terms, term_offsets = split_terms(unique_words)
    codes = pc.index_in(terms, vocabulary).fill_null(len(vocabulary)).to_numpy()
    n_terms = np.diff(term_offsets)[word_indices]
    return (
        codes[expand_ranges(term_offsets[word_indices], n_terms)],
        lengths_to_offsets(n_terms)[offsets],
    )


class Passages(NamedTuple):
    """Texts split into fixed-size ``blocks``. Passage ``i`` consists of blocks ``starts[i]`` and ``starts[i] + 1``."""

    blocks: np.ndarray
    starts: np.ndarray
    text_no: np.ndarray
    first_word: np.ndarray
    n_terms: int

    @classmethod
    def of(cls, codes: np.ndarray, offsets: np.ndarray, n_terms: int) -> Passages:
        lengths = np.diff(offsets)
        n_blocks = np.maximum(-(-lengths // BLOCK_WORDS), 2) * (lengths > 0)
        first_block = lengths_to_offsets(n_blocks)
        n_passages = np.maximum(n_blocks - 1, 0)
        padded = np.full(first_block[-1] * BLOCK_WORDS, n_terms + 1, np.int32)
        padded[expand_ranges(first_block[:-1] * BLOCK_WORDS, lengths)] = codes
        starts = expand_ranges(first_block[:-1], n_passages)
        text_idx = np.repeat(np.arange(len(lengths)), n_passages)
        blocks = _mask_duplicates(padded.reshape(-1, BLOCK_WORDS), n_terms)
        return cls(
            blocks,
            starts,
            text_idx,
            (starts - first_block[text_idx]) * BLOCK_WORDS,
            n_terms,
        )

    def codes(self) -> np.ndarray:
        """Return one row of codes per passage, replacing duplicate terms with padding so that no term dominates."""
        return _mask_duplicates(
            np.hstack([self.blocks[self.starts], self.blocks[self.starts + 1]]),
            self.n_terms,
        )

    def holding(self, text_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return the indices of the two passages containing each word. They are equal at either end of a text."""
        first, end = (
            np.searchsorted(self.text_no, text_idx, side) for side in ("left", "right")
        )
        return np.clip(
            np.add.outer([-1, 0], first + word_idx // BLOCK_WORDS), first, end - 1
        )

    def sums(self, per_code: np.ndarray, selection: slice = slice(None)) -> np.ndarray:
        """Sum the vectors of the distinct terms in each selected passage, computing each block's sum only once."""
        starts = self.starts[selection]
        first, *rest = self.blocks[starts[0] : starts[-1] + 2].T
        block_sums = per_code[first]
        for codes in rest:
            block_sums += per_code.take(codes, axis=0)
        totals = block_sums[starts - starts[0]] + block_sums[starts - starts[0] + 1]
        # Terms that appear in both blocks were counted twice, so subtract them once.
        sorted_codes = np.sort(
            np.hstack([self.blocks[starts], self.blocks[starts + 1]])
        )
        rows, columns = np.nonzero(_is_duplicate(sorted_codes, self.n_terms))
        duplicate_ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        for rank in range(duplicate_ranks.max(initial=-1) + 1):
            indices = np.flatnonzero(duplicate_ranks == rank)
            totals[rows[indices]] -= per_code.take(
                sorted_codes[rows[indices], columns[indices]], axis=0
            )
        return totals


def _is_duplicate(sorted_codes: np.ndarray, n_terms: int) -> np.ndarray:
    return (np.diff(sorted_codes, prepend=np.int32(-1)) == 0) & (sorted_codes < n_terms)


def _mask_duplicates(codes: np.ndarray, n_terms: int) -> np.ndarray:
    sorted_codes = np.sort(codes)
    return np.where(
        _is_duplicate(sorted_codes, n_terms), np.int32(n_terms + 1), sorted_codes
    )


def tf_idf_norms(codes: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector, treating all out-of-vocabulary words as distinct."""
    sorted_codes = np.sort(codes)
    positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
    is_new = (np.diff(sorted_codes, prepend=np.int32(-1)) > 0) | (
        sorted_codes >= len(idf) - 2
    )
    rank_in_run = positions - np.maximum.accumulate(positions * is_new, axis=1)
    return np.sqrt(
        np.einsum(
            "ij,ij->i",
            (idf**2).take(sorted_codes),
            (2 * rank_in_run + 1).astype(np.float32),
        )
    )


def truncated_svd(
    passages: DataFrame,
    idf: np.ndarray,
    rank: int,
    seed: int,
    extra_gram: Callable[[np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading non-zero singular values and right singular vectors of the passages' TF-IDF matrix.

    ``passages`` has columns ``codes`` and ``weight`` (the row's target L2 norm), and is scanned once per iteration.
    ``idf`` has a value for every code. Only terms-by-``rank`` matrices leave the executors.

    ``extra_gram`` returns the projected Gram matrix of additional rows that are too numerous to scan more than once;
    see ``projected_gram``. The result then covers all rows, restricted to the subspace computed from ``passages``.
    """
    n_terms = len(idf) - 2
    basis = np.random.default_rng(seed).standard_normal(
        (n_terms, min(rank + OVERSAMPLING, n_terms))
    )
    for _ in range(POWER_STEPS + 1):
        basis = np.linalg.qr(_gram_product(passages, idf, basis)).Q
    gram = basis.T @ _gram_product(passages, idf, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram + extra_gram(basis) if extra_gram else gram
    )
    leading = np.flatnonzero(eigenvalues > EPSILON * eigenvalues[-1])[::-1][:rank]
    return np.sqrt(eigenvalues[leading]), basis @ eigenvectors[:, leading]


def projected_gram(
    texts: DataFrame, vocabulary: pa.Array, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``(A @ basis).T @ (A @ basis)``, where ``A`` has a unit-norm TF-IDF row per passage of each ``text``."""
    schema = "band int, values array<float>"
    per_code = idf[:, None] * np.pad(basis, ((0, 2), (0, 0)))
    project = partial(
        _project_texts,
        vocabulary=vocabulary,
        idf=idf,
        per_code=per_code.astype(np.float32),
    )
    rows = (
        texts.select("text")
        .mapInArrow(project, schema)
        .groupBy("band")
        .applyInArrow(_sum_partials, schema)
    )
    table = rows.toArrow()
    gram = np.zeros((basis.shape[1], basis.shape[1]))
    if len(table):
        gram[table["band"].to_numpy()] = (
            pc.list_flatten(table["values"]).to_numpy().reshape(gram.shape)
        )
    return gram


def _project_texts(
    batches: Iterator[pa.RecordBatch],
    vocabulary: pa.Array,
    idf: np.ndarray,
    per_code: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((per_code.shape[1], per_code.shape[1]))
    for batch in split_batches(batches):
        passages = Passages.of(
            *encode_terms(batch["text"], vocabulary), len(vocabulary)
        )
        codes = passages.codes()
        for start in range(0, len(codes), PASSAGES_AT_ONCE):
            chunk = slice(start, start + PASSAGES_AT_ONCE)
            latent = (
                passages.sums(per_code, chunk)
                / tf_idf_norms(codes[chunk], idf)[:, None]
            )
            gram += latent.T @ latent
    for band, row in enumerate(gram):
        yield _make_band_row(band, row.astype(np.float32))


def _gram_product(
    passages: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` per partition, then sum the partial products by band (a range of terms)."""
    schema = "band int, values array<float>"
    partials = passages.mapInArrow(
        partial(_multiply_rows, idf=idf, basis=basis.astype(np.float32)), schema
    )
    bands = (
        partials.groupBy("band")
        .applyInArrow(_sum_partials, schema)
        .toArrow()
        .sort_by("band")
    )
    return (
        pc.list_flatten(bands["values"]).to_numpy().reshape(basis.shape).astype(float)
    )


def _multiply_rows(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_terms = len(basis)
    basis = np.pad(basis, ((0, 2), (0, 0)))
    product = np.zeros_like(basis)
    for batch in batches:
        for start in range(0, len(batch), PASSAGES_AT_ONCE):
            chunk = batch[start : start + PASSAGES_AT_ONCE]
            codes = chunk["codes"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
            terms, column_idx = np.unique(codes, return_inverse=True)
            rows = np.zeros((len(codes), len(terms)), np.float32)
            np.add.at(rows, (np.arange(len(codes))[:, None], column_idx), idf[codes])
            rows *= (chunk["weight"].to_numpy() / tf_idf_norms(codes, idf)).astype(
                np.float32
            )[:, None]
            product[terms] += rows.T @ (rows @ basis[terms])
    for band, start in enumerate(range(0, n_terms, TERMS_PER_BAND)):
        yield _make_band_row(
            band, product[start : min(start + TERMS_PER_BAND, n_terms)].ravel()
        )


def _sum_partials(parts: pa.Table) -> pa.Table:
    total = (
        pc.list_flatten(parts["values"])
        .to_numpy()
        .reshape(len(parts), -1)
        .sum(axis=0, dtype=float)
    )
    return pa.table(_make_band_row(parts["band"][0].as_py(), total.astype(np.float32)))


def _make_band_row(band: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "band": pa.array([band], pa.int32()),
            "values": pa.array([values], pa.list_(pa.float32())),
        }
    )
