"""Benchmark decontamination: detect verbatim and paraphrased benchmark items using latent semantic retrieval.

Terms are weighted by corpus-wide IDF. A truncated SVD of benchmark and corpus passages defines a low-dimensional
space in which each corpus passage is compared with the benchmark passages by cosine similarity. Candidates are
rescored with the exact cosine, then verified on the surrounding text using the longest common subsequence (LCS) with
the item and the overlap with its answer. A separate exact search looks for whole items and long runs of their words.
The corpus text is scanned but never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.llm.corpus import select_id_and_text, drop_null_ids, passthrough_columns
from wedgework.llm.latent_space import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    PASSAGES_AT_ONCE,
    Passages,
    encode_terms,
    projected_gram,
    split_terms,
    tf_idf_norms,
    truncated_svd,
)
from wedgework.llm.shared_runs import SharedRunFinder
from wedgework.llm.words import split_batches, expand_ranges
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import empty_frame
from wedgework.plans.joins import join_by_size

MATCHES = (
    "doc_id bigint, item_id bigint, first_word bigint, cosine double, lcs_share double, answer_share double, "
    "is_leak boolean"
)
# If an item has no answer, this trailing fraction of its words is used as the answer.
CLOSING_SHARE = 0.25
# Longer items are split into overlapping sections of this many words, so that excerpts also count as leaks.
SECTION_WORDS = 96
# Maximum length of a paraphrase relative to the original item.
STRETCH = 1.5
# Total weight of the corpus passages in the SVD, relative to that of the benchmark passages.
CORPUS_WEIGHT = 0.25
# Floor on the passage frequency of a short item's terms, so that a single word cannot establish a leak.
RAREST_SHARE = 1e-5
SVD_TASKS = 8
CANDIDATES_AT_ONCE = 4_096


@dataclass(frozen=True)
class LeakSettings:
    """Search parameters and leak detection thresholds.

    A candidate must reach ``min_cosine``, which is scaled down for shorter passages. It is a leak if its LCS ratio
    with the item reaches ``copy_share``, or if the ratio reaches ``reworded_share`` and ``answer_share`` of the
    answer's TF-IDF weight is present. Both cases also require ``reworded_share`` of the item's own weight, so that
    common words alone cannot trigger a leak.

    Items shorter than ``min_reworded_words`` must match exactly. Such a match is a leak if the summed IDF of its terms,
    excluding copies of the item from the counts, reaches ``min_rarity``. Neither the sum nor the threshold depends on
    corpus size. An item such as "yes" is therefore matched but not flagged. A run of ``min_run_words`` consecutive item
    words also matches, regardless of cosine and overlap, and is a leak if its summed IDF reaches ``min_rarity``.

    The SVD is fitted on all benchmark and corpus passages, restricted to the benchmark's leading subspace: directions
    orthogonal to every item do not affect dot products with items. The benchmark is processed in blocks of about
    ``block_bytes`` to bound task memory; each block scans the corpus separately.
    """

    rank: int = 192
    min_cosine: float = 0.3
    copy_share: float = 0.75
    reworded_share: float = 0.5
    answer_share: float = 0.5
    min_reworded_words: int = 8
    block_bytes: int = 1 << 20
    seed: int = 42
    min_rarity: float = 12.0
    min_run_words: int = 13


def find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id, item_id, first_word, cosine, lcs_share, answer_share, is_leak`` per matching document-item pair.

    ``is_leak`` is false for exact matches whose words are too common to indicate contamination.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``. Matching ignores case and punctuation. If an
    item matches more than once in a document or its duplicate rows, the most complete match is returned, with ties
    broken by earliest position; ``first_word`` is at or shortly before its start. Identical items are each reported.
    Null or empty texts on either side produce no matches, nor do empty tables. Long texts are not truncated. Rows with
    a null ``doc_id`` and extra columns are ignored.
    """
    answer_expr = "string(answer)" if "answer" in benchmark.columns else "string(NULL)"
    typed_df = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "text", f"nvl({answer_expr}, '') AS answer"
    )
    items = store(typed_df.where("text IS NOT NULL").distinct())
    n_blocks = items.n_bytes // settings.block_bytes + 1
    blocks = (
        items.frame.where(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}")
        for block in range(n_blocks)
    )
    matches_df = reduce(
        DataFrame.union,
        (_search_block(select_id_and_text(docs), block, settings) for block in blocks),
    )
    best_match = F.expr(
        "max(struct(is_leak, lcs_share, answer_share, -first_word AS minus_first_word, cosine)) AS best"
    )
    best_df = (
        matches_df.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )
    return best_df.withColumn("first_word", -F.col("minus_first_word")).select(
        *matches_df.columns
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id, item_id, first_word, cosine, lcs_share, answer_share`` for leaks flagged by ``find_matches``."""
    return find_matches(docs, benchmark, settings).where("is_leak").drop("is_leak")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop all rows of the documents flagged by ``find_leaks``."""
    contaminated_ids = store(
        find_leaks(docs, benchmark, settings).select("doc_id").distinct()
    )
    return join_by_size(
        drop_null_ids(docs), contaminated_ids, ["doc_id"], "left_anti"
    ).select(*passthrough_columns(docs))


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length using the bit-parallel algorithm (Hyyroe 2004)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(left):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for term in right:
        matches = row & position_masks.get(term, 0)
        row = (row + matches | row - matches) & full_mask
    return len(left) - row.bit_count()


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    codes: np.ndarray
    answer: np.ndarray
    is_common: bool = False


class _BenchmarkIndex(NamedTuple):
    """Index of one benchmark block. Passage ``j`` has ``codes[j]``, ``targets[:, j]`` and item index ``owners[j]``."""

    vocabulary: pa.Array
    items: list[_BenchmarkItem]
    idf: np.ndarray
    term_vectors: np.ndarray
    targets: np.ndarray
    min_cosines: np.ndarray
    owners: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    runs: SharedRunFinder


def _search_block(
    corpus_df: DataFrame, block_df: DataFrame, settings: LeakSettings
) -> DataFrame:
    table = block_df.toArrow().sort_by(
        [(name, "ascending") for name in block_df.columns]
    )
    questions = table["text"].combine_chunks()
    answers = table["answer"].combine_chunks()
    vocabulary = split_terms(pa.concat_arrays([questions, answers]))[0].unique()
    items = [
        _BenchmarkItem(
            item_id,
            section,
            answer if len(answer) else section[-int(CLOSING_SHARE * len(section)) :],
        )
        for item_id, codes, answer in zip(
            table["item_id"].to_pylist(),
            _encode_texts(questions, vocabulary),
            _encode_texts(answers, vocabulary),
        )
        if len(codes)
        for section in _split_sections(codes)
    ]
    if not items:
        return empty_frame(corpus_df.sparkSession, MATCHES)
    short_phrases = sorted(
        {
            tuple(item.codes)
            for item in items
            if len(item.codes) < settings.min_reworded_words
        }
    )
    term_idf, n_passages, phrase_idf = _compute_idf_stats(
        corpus_df, vocabulary, short_phrases
    )
    common_phrases = {
        phrase
        for phrase, total in zip(short_phrases, phrase_idf)
        if total < settings.min_rarity
    }
    items = [
        item._replace(is_common=tuple(item.codes) in common_phrases) for item in items
    ]
    index = _build_index(corpus_df, vocabulary, items, term_idf, n_passages, settings)
    return store(
        corpus_df.mapInArrow(partial(_scan, index=index, settings=settings), MATCHES)
    ).frame


def _split_sections(codes: np.ndarray) -> list[np.ndarray]:
    starts = range(0, len(codes) - SECTION_WORDS, SECTION_WORDS // 2)
    return [
        *(codes[start : start + SECTION_WORDS] for start in starts),
        codes[-SECTION_WORDS:],
    ]


def _encode_texts(texts: pa.Array, vocabulary: pa.Array) -> list[np.ndarray]:
    codes, bounds = encode_terms(texts, vocabulary)
    return np.split(codes, bounds[1:-1])


def _compute_idf_stats(
    corpus_df: DataFrame, vocabulary: pa.Array, phrases: list[tuple[int, ...]]
) -> tuple[np.ndarray, float, list[float]]:
    """Return each term's passage-level IDF, the passage count, and each phrase's summed IDF excluding its copies."""
    count_fn = partial(
        _count_passages,
        vocabulary=vocabulary,
        copies=SharedRunFinder.of(phrases, SECTION_WORDS),
    )
    partial_counts_df = corpus_df.select("text").mapInArrow(
        count_fn, "phrase_no bigint, code bigint, n bigint"
    )
    counts_table = partial_counts_df.groupBy("phrase_no", "code").sum("n").toArrow()
    counts = {
        (phrase_idx, code): n
        for phrase_idx, code, n in zip(*counts_table.to_pydict().values())
    }
    passage_counts = np.array(
        [counts.get((-1, code), 0) for code in range(len(vocabulary) + 1)], float
    )

    def idf_excluding_copies(phrase_idx: int, code: int) -> float:
        n_excluded = counts.get((phrase_idx, code), 0)
        return -np.log(
            max(
                (passage_counts[code] - n_excluded)
                / max(passage_counts[-1] - n_excluded, 1),
                RAREST_SHARE,
            )
        )

    phrase_idf = [
        sum(idf_excluding_copies(i, code) for code in set(phrase))
        for i, phrase in enumerate(phrases)
    ]
    return (
        np.log((passage_counts[-1] + 2) / (passage_counts[:-1] + 1)),
        passage_counts[-1],
        phrase_idf,
    )


def _build_index(
    corpus_df: DataFrame,
    vocabulary: pa.Array,
    items: list[_BenchmarkItem],
    term_idf: np.ndarray,
    n_passages: float,
    settings: LeakSettings,
) -> _BenchmarkIndex:
    n_terms = len(vocabulary)
    # In passage norms, out-of-vocabulary words get the median IDF and padding gets zero weight.
    idf = np.append(term_idf, [np.median(term_idf), 0]).astype(np.float32)

    bounds = np.cumsum([0, *(len(item.codes) for item in items)])
    passages = Passages.of(
        np.concatenate([item.codes for item in items]), bounds, n_terms
    )
    passages_df = corpus_df.sparkSession.createDataFrame(
        pa.table(_to_record_batch(passages))
    ).withColumn("weight", F.lit(1.0))
    train_df = store(passages_df.repartition(SVD_TASKS)).frame
    weight = CORPUS_WEIGHT * len(passages.starts) / max(n_passages, 1)
    singular_values, basis = truncated_svd(
        train_df,
        idf,
        settings.rank,
        settings.seed,
        lambda span: weight * projected_gram(corpus_df, vocabulary, idf, span),
    )

    # Directions with a singular value above 1 are shared by many passages. Downweight them so they do not dominate.
    term_vectors = (
        idf[:, None] * np.pad(basis / np.maximum(singular_values, 1), ((0, 2), (0, 0)))
    ).astype(np.float32)
    # Scale each target so that an exact copy of its passage has cosine 1, regardless of truncation loss.
    latent = passages.sums(term_vectors)
    norms = tf_idf_norms(passages.codes(), idf)
    targets = latent.T * norms / np.maximum((latent**2).sum(axis=1), 1e-12)
    min_cosines = settings.min_cosine * np.sqrt(
        (passages.codes() < n_terms).mean(axis=1, dtype=np.float32)
    )
    # Short items are handled by the exact search only.
    min_cosines[np.diff(bounds)[passages.text_no] < settings.min_reworded_words] = (
        np.inf
    )
    run_finder = SharedRunFinder.of(
        [item.codes for item in items], settings.min_run_words
    )
    return _BenchmarkIndex(
        vocabulary,
        items,
        idf,
        term_vectors,
        targets,
        min_cosines,
        passages.text_no,
        passages.codes(),
        norms,
        run_finder,
    )


def _count_passages(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array, copies: SharedRunFinder
) -> Iterator[pa.RecordBatch]:
    """Count the passages containing each term, both within copies of each phrase and overall (``phrase_no`` -1).

    The total passage count is emitted under the extra code ``len(vocabulary)``.
    """
    n_terms = len(vocabulary)
    counts = np.zeros(n_terms + 1, np.int64)
    for batch in split_batches(batches):
        codes, bounds = encode_terms(batch["text"], vocabulary)
        passages = Passages.of(codes, bounds, n_terms)
        sorted_codes = np.sort(passages.codes())
        counts[:-1] += np.bincount(
            sorted_codes[np.diff(sorted_codes, prepend=-1) > 0], minlength=n_terms
        )[:n_terms]
        counts[-1] += len(sorted_codes)
        if matches := list(copies.find(codes, bounds)):
            text_idx, phrase_idx, first_word, length = np.concatenate(matches).T
            text_idx = np.repeat(text_idx, length)
            word_idx = expand_ranges(first_word, length)
            keys = (
                np.repeat(phrase_idx, length) * n_terms
                + codes[bounds[text_idx] + word_idx]
            )
            deduped_keys = np.unique(
                keys * len(sorted_codes) + passages.holding(text_idx, word_idx)
            ) // len(sorted_codes)
            keys, n = np.unique(deduped_keys, return_counts=True)
            yield pa.record_batch(
                {"phrase_no": keys // n_terms, "code": keys % n_terms, "n": n}
            )
    seen_codes = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "phrase_no": np.full_like(seen_codes, -1),
            "code": seen_codes,
            "n": counts[seen_codes],
        }
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield _to_record_batch(
            Passages.of(*encode_terms(batch["text"], vocabulary), len(vocabulary))
        )


def _to_record_batch(passages: Passages) -> pa.RecordBatch:
    bounds = np.arange(len(passages.starts) + 1, dtype=np.int32) * PASSAGE_WORDS
    return pa.record_batch(
        {"codes": pa.ListArray.from_arrays(bounds, passages.codes().ravel())}
    )


def _scan(
    batches: Iterator[pa.RecordBatch], index: _BenchmarkIndex, settings: LeakSettings
) -> Iterator[pa.RecordBatch]:
    column_names = [column.split()[0] for column in MATCHES.split(", ")]
    schema = pa.schema(
        zip(column_names, [pa.int64()] * 3 + [pa.float64()] * 3 + [pa.bool_()])
    )
    for batch in split_batches(batches):
        codes, bounds = encode_terms(batch["text"], index.vocabulary)
        passages, doc_ids = (
            Passages.of(codes, bounds, len(index.vocabulary)),
            batch["doc_id"].to_pylist(),
        )
        for search in (_find_latent_matches, _find_exact_matches):
            matches = (
                (doc_ids[row], *rest)
                for row, *rest in search(codes, bounds, passages, index, settings)
            )
            for chunk in batched(matches, CANDIDATES_AT_ONCE):
                yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _find_latent_matches(
    codes: np.ndarray,
    bounds: np.ndarray,
    passages: Passages,
    index: _BenchmarkIndex,
    settings: LeakSettings,
) -> Iterator[tuple]:
    """Yield candidates verified as leaks, as ``MATCHES`` rows with the batch row index in place of ``doc_id``."""
    for passage_idx, item_idx, cosine in _find_candidates(passages, index):
        row = passages.text_no[passage_idx]
        item = index.items[item_idx]
        words = codes[bounds[row] : bounds[row + 1]]
        if result := _verify_candidate(
            item, words, passages.first_word[passage_idx], index.idf, settings
        ):
            yield row, item.item_id, result[0], cosine, *result[1:], True


def _find_exact_matches(
    codes: np.ndarray,
    bounds: np.ndarray,
    passages: Passages,
    index: _BenchmarkIndex,
    settings: LeakSettings,
) -> Iterator[tuple]:
    """Yield exact matches regardless of cosine similarity, in the same format as ``_find_latent_matches``."""
    passage_codes = passages.codes()
    perfect_matches = set()
    for runs in index.runs.find(codes, bounds):
        for (row, item_idx, first_word, length), passage_ids in zip(
            runs.tolist(), passages.holding(runs[:, 0], runs[:, 2]).T
        ):
            if (row, item_idx) in perfect_matches:
                continue
            item = index.items[item_idx]
            words = codes[bounds[row] + first_word : bounds[row + 1]]
            target_ids = np.arange(
                *np.searchsorted(index.owners, [item_idx, item_idx + 1])
            )
            cosines = _cosine_similarities(
                passage_codes[np.tile(passage_ids, len(target_ids))],
                np.repeat(target_ids, len(passage_ids)),
                index,
            )
            if length == len(item.codes):
                width = length
                lcs_share = 1.0
                is_leak = not item.is_common
            else:
                width = int(STRETCH * len(item.codes))
                lcs_share = lcs_length(
                    item.codes.tolist(), words[:width].tolist()
                ) / len(item.codes)
                is_leak = bool(
                    index.idf[np.unique(words[:length])].sum() >= settings.min_rarity
                )
            answer_share = _answer_overlap(item, words, width, index.idf)
            if length == len(item.codes) and answer_share == 1:
                perfect_matches.add((row, item_idx))
            yield row, item.item_id, first_word, float(
                cosines.max()
            ), lcs_share, answer_share, is_leak


def _find_candidates(
    passages: Passages, index: _BenchmarkIndex
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(passage index, item index, cosine)`` wherever the cosine meets a benchmark passage's threshold."""
    codes = passages.codes()
    scaled_targets = np.ascontiguousarray(index.targets / index.min_cosines)
    for start in range(0, len(codes), PASSAGES_AT_ONCE):
        chunk = slice(start, start + PASSAGES_AT_ONCE)
        norms = tf_idf_norms(codes[chunk], index.idf)
        candidates = np.flatnonzero(
            passages.sums(index.term_vectors, chunk) @ scaled_targets >= norms[:, None]
        )
        for offset in range(0, len(candidates), CANDIDATES_AT_ONCE):
            passage_ids, target_ids = np.divmod(
                candidates[offset : offset + CANDIDATES_AT_ONCE], len(index.owners)
            )
            cosines = _cosine_similarities(
                codes[start + passage_ids], target_ids, index
            )
            is_similar = cosines >= index.min_cosines[target_ids]
            yield from zip(
                start + passage_ids[is_similar],
                index.owners[target_ids[is_similar]],
                cosines[is_similar].tolist(),
            )


def _cosine_similarities(
    words: np.ndarray, target_ids: np.ndarray, index: _BenchmarkIndex
) -> np.ndarray:
    """Return the cosine similarity of each corpus passage ``words[i]`` with benchmark passage ``target_ids[i]``."""
    term_counts = (index.codes[target_ids][:, :, None] == words[:, None, :]).sum(
        axis=1, dtype=np.uint8
    )
    dot_products = (term_counts * index.idf[words] ** 2).sum(axis=1)
    # Clip to 1, which can only be exceeded through rounding error.
    return np.minimum(
        dot_products / (tf_idf_norms(words, index.idf) * index.lengths[target_ids]), 1
    )


def _idf_weighted_overlap(
    wanted: np.ndarray, observed: np.ndarray, idf: np.ndarray
) -> float:
    terms = set(wanted.tolist())
    return idf[list(terms.intersection(observed.tolist()))].sum(dtype=float) / idf[
        list(terms)
    ].sum(dtype=float)


def _answer_overlap(
    item: _BenchmarkItem, words: np.ndarray, width: int, idf: np.ndarray
) -> float:
    """Return the fraction of the answer's IDF weight found in or shortly after the first ``width`` words."""
    return _idf_weighted_overlap(
        item.answer, words[: width + BLOCK_WORDS + 2 * len(item.answer)], idf
    )


def _verify_candidate(
    item: _BenchmarkItem,
    words: np.ndarray,
    passage_start: int,
    idf: np.ndarray,
    settings: LeakSettings,
) -> tuple[int, float, float] | None:
    """Return ``first_word, lcs_share, answer_share`` if the text around the passage leaks the item, else ``None``."""
    width = int(STRETCH * len(item.codes))
    start = max(passage_start - width, 0)
    context = words[start : passage_start + PASSAGE_WORDS + width]
    if _idf_weighted_overlap(item.codes, context, idf) < settings.reworded_share:
        return None
    # Each window starts at one of the item's words. If it is longer than the item, some offsets can be skipped.
    hit_positions = np.flatnonzero(np.isin(context, item.codes))
    item_codes = item.codes.tolist()
    offsets = hit_positions[
        np.diff(hit_positions // max((width - len(item_codes)) // 2, 1), prepend=-1) > 0
    ].tolist()
    lcs_lengths = [
        lcs_length(item_codes, context[offset : offset + width].tolist())
        for offset in offsets
    ]
    first_word = start + offsets[np.argmax(lcs_lengths)]
    lcs_share = max(lcs_lengths) / len(item_codes)
    if (
        min(
            lcs_share,
            _idf_weighted_overlap(
                item.codes, words[first_word : first_word + width], idf
            ),
        )
        < settings.reworded_share
    ):
        return None
    answer_share = _answer_overlap(item, words[first_word:], width, idf)
    is_leak = lcs_share >= settings.copy_share or answer_share >= settings.answer_share
    return (int(first_word), lcs_share, answer_share) if is_leak else None
