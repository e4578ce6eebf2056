"""Language identification using bit-sliced Bloom filters of character n-grams, one filter per language.

Slot ``i`` holds bit ``i`` of every language's filter, so three probes and two ANDs give the bitmask of all languages
that contain an n-gram. Each text is assigned the language with the most hits, after correcting for each filter's
expected false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.llm.corpus import select_id_and_text, in_sample
from wedgework.llm.words import (
    dictionary_encode_words,
    mix64,
    split_batches,
    split_words,
    make_text_udf,
)
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
N_PROBES, SLOT_BITS = 3, 20
# With this many languages the filters take 32 MB.
MAX_LANGUAGES = 256
LANGUAGES_PER_SLICE = 64
NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters where language ``i`` is bit ``i % 64`` of ``slices[i // 64]``.

    Languages are ordered by descending frequency.
    """

    languages: list[str]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        return np.array(
            [
                _bits(self.slices, lang_idx).mean() ** N_PROBES
                for lang_idx in range(len(self.languages))
            ]
        )

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bitmask of languages containing each hashed n-gram, in the same layout as ``slices``."""
        slots = (
            (hashes >> probe * SLOT_BITS).astype(np.int64) & self.slices.shape[1] - 1
            for probe in range(N_PROBES)
        )
        return np.bitwise_and.reduce(
            [self.slices.take(probe_slots, axis=1) for probe_slots in slots]
        )


def fit_language_filters(
    docs: DataFrame,
    docs_per_language: int = 5_000,
    min_rate: float = 5e-6,
    min_relative_rate: float = 0.25,
    slot_bits: int = SLOT_BITS,
) -> LanguageFilters:
    """Fit the filters on ``text`` and ``lang``, hash-sampling about ``docs_per_language`` documents per language.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_rate``, which bounds the
    filter's load, and at least ``min_relative_rate`` times its highest frequency in any language, which excludes quoted
    foreign text. Rows with a null ``lang`` are ignored; duplicate rows are each counted.
    """
    if not 1 <= slot_bits <= SLOT_BITS:
        raise ValueError(f"slot_bits must be from 1 to {SLOT_BITS}")
    labelled_df = select_id_and_text(docs, "lang").where("lang IS NOT NULL")
    doc_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [lang for lang, _ in doc_counts]
    slice_type = np.min_scalar_type(2 ** min(len(languages), LANGUAGES_PER_SLICE) - 1)
    slices = np.zeros(
        (-(-len(languages) // LANGUAGES_PER_SLICE), 1 << slot_bits), slice_type
    )
    if not languages:
        return LanguageFilters(languages, slices)

    indexed_df = labelled_df.withColumn(
        "number", (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    )
    sample_df = indexed_df.where(
        in_sample(
            F.lit([docs_per_language / n_docs for _, n_docs in doc_counts])[
                F.col("number")
            ]
        )
    )
    partial_counts_df = sample_df.select("number", "text").mapInArrow(
        _count_ngrams, "number int, gram bigint, n bigint"
    )
    counts_df = store(
        aggregate(partial_counts_df, ["number", "gram"], n="sum(n)")
    ).frame

    totals_df = F.broadcast(aggregate(counts_df, ["number"], total="sum(n)"))
    rates_df = counts_df.join(totals_df, "number").withColumn(
        "rate", F.col("n") / F.col("total")
    )
    frequent_ngrams_df = rates_df.withColumn(
        "highest", F.max("rate").over(Window.partitionBy("gram"))
    ).where(f"rate >= greatest({min_rate}, {min_relative_rate} * highest)")
    probes = ", ".join(
        f"shiftright(gram, {probe * SLOT_BITS}) & {(1 << slot_bits) - 1}"
        for probe in range(N_PROBES)
    )
    bits_df = frequent_ngrams_df.selectExpr(
        f"number DIV {LANGUAGES_PER_SLICE} AS slice_no",
        f"explode(array({probes})) AS slot",
        f"shiftleft(1L, number % {LANGUAGES_PER_SLICE}) AS bit",
    )
    masks = aggregate(bits_df, ["slice_no", "slot"], mask="bit_or(bit)").toArrow()
    slices[masks["slice_no"].to_numpy(), masks["slot"].to_numpy()] = (
        masks["mask"].to_numpy().astype(slice_type)
    )
    return LanguageFilters(languages, slices)


def predict_language(text: Column | str, filters: LanguageFilters) -> Column:
    """Return a struct column of ``lang_pred, score, margin``; see ``identify_languages``."""
    classify = partial(
        _classify_texts, filters=filters, chance=filters.false_positive_rates()
    )
    return make_text_udf(
        lambda: classify, "lang_pred string, score double, margin double"
    )(text)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id, lang_pred, score, margin`` for each row, including duplicates, without a shuffle.

    Predictions use only the text. ``score`` is the fraction of its n-grams found in the language's filter, corrected
    for false positives, and ``margin`` is the difference from the second-best score. Ties are broken by most training
    rows, then by name. Null texts and texts without letters get ``und`` and 0, as do all texts if no language was
    fitted. Long texts are not truncated. Rows with a null ``doc_id`` and extra columns are ignored, and empty input
    returns no rows.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", predict_language("text", filters).alias("found"))
        .select("doc_id", "found.*")
    )


def _bits(slices: np.ndarray, lang_idx: int) -> np.ndarray:
    return (
        slices[lang_idx // LANGUAGES_PER_SLICE] >> lang_idx % LANGUAGES_PER_SLICE & 1
    ).astype(bool)


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the n-gram hashes of the words' lowercased letters and their word indices."""
    letters = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", " ")
    )
    padded = [
        f" {word} " if word else "" for word in letters.to_numpy(zero_copy_only=False)
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    word_ids = np.repeat(
        np.arange(len(padded)), np.fromiter(map(len, padded), np.int64, len(padded))
    )
    rolling_hashes = code_points.astype(np.uint64)
    is_valid = code_points != ord(" ")
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        yield mix64(rolling_hashes[is_valid]), word_ids[: len(is_valid)][is_valid]
        rolling_hashes = rolling_hashes[:-1] * NGRAM_HASH_BASE + code_points[length:]
        is_valid = word_ids[: len(rolling_hashes)] == word_ids[length:]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for lang_idx in batch["number"].unique():
            codes, vocabulary = dictionary_encode_words(
                split_words(batch["text"].filter(pc.equal(batch["number"], lang_idx)))[
                    0
                ]
            )
            word_counts = np.bincount(codes)
            for hashes, word_ids in _hash_ngrams(vocabulary):
                counts = pa.table(
                    {"gram": hashes.view(np.int64), "n": word_counts[word_ids]}
                ).group_by("gram", use_threads=False)
                counts = counts.aggregate([("n", "sum")])
                columns = {
                    "number": pa.repeat(lang_idx, len(counts)),
                    "gram": counts["gram"],
                    "n": counts["n_sum"],
                }
                yield from pa.table(columns).to_batches()


def _classify_texts(
    texts: pa.Array, filters: LanguageFilters, chance: np.ndarray
) -> pa.Array:
    words, bounds = split_words(texts)
    codes, vocabulary = dictionary_encode_words(words)
    probe_results = [
        (filters.masks(hashes), word_ids)
        for hashes, word_ids in _hash_ngrams(vocabulary)
    ]
    masks, word_ids = (np.concatenate(parts, axis=-1) for parts in zip(*probe_results))
    text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds))

    def count_per_text(ngram_word_ids: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_idx,
            np.bincount(ngram_word_ids, minlength=len(vocabulary))[codes],
            len(texts),
        )

    # Pad with two rows of zeros so that the top two scores exist even with fewer than two languages.
    ngram_counts = np.maximum(count_per_text(word_ids), 1)
    scores = np.zeros((len(chance) + 2, len(texts)))
    for lang_idx, false_positive_rate in enumerate(chance):
        hit_rate = count_per_text(word_ids[_bits(masks, lang_idx)]) / ngram_counts
        scores[lang_idx] = np.clip(
            (hit_rate - false_positive_rate) / max(1 - false_positive_rate, 1e-9), 0, 1
        )

    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    best_lang_idx = np.where(has_letter, scores.argmax(axis=0), len(chance))
    second_score, best_score = np.sort(scores * has_letter, axis=0)[-2:]
    labels = pa.array([*filters.languages, UNDETERMINED]).take(best_lang_idx)
    return pa.StructArray.from_arrays(
        [labels, best_score, best_score - second_score],
        ["lang_pred", "score", "margin"],
    )
