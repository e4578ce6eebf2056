"""Lexicon-based toxicity scoring that matches inflections and misspellings and down-weights quoted text.

A term's weight is the log ratio of its frequency in toxic text to its frequency in clean text. Each hit is scaled by
its context, and the total is adjusted for text length, since longer texts are more likely to contain a term by chance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wedgework.llm.corpus import bounded_sample, select_id_and_text, drop_null_ids
from wedgework.llm.fuzzy_lexicon import FuzzyLexicon
from wedgework.llm.words import (
    TextKernel,
    cached_per_word,
    hash_words,
    dictionary_encode_words,
    split_batches,
    split_words,
    make_text_udf,
)
from wedgework.plans.checkpoints import Sized, store
from wedgework.plans.groups import aggregate

THRESHOLD = 0.5
WORD_PATTERN = re.compile(r"[^\W_]+(?:[*@$]+[^\W_]+)*")
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
# With thousands of rare words, many that occur only twice appear only in toxic text by chance.
MIN_TERM_OCCURRENCES = 3
# A stem needs at least SHORTEST_STEM letters and MIN_STEM_FORMS distinct suffixes in toxic text.
SHORTEST_STEM = 4
LONGEST_ENDING = 4
MIN_STEM_FORMS = 4
# Minimum term lengths for edit distances 1 and 2, and the toxic occurrences required to enable fuzzy matching.
ONE_EDIT_LENGTH = 5
TWO_EDIT_LENGTH = 9
WELL_ATTESTED_USES = 5
# Prior for the fraction of a term's occurrences that are misspelled.
MISSPELLED_SHARE = 0.1
MAX_HARMLESS_WORDS = 100_000
# Longer texts get the maximum of their overall score and their highest-scoring segment of this many words.
SEGMENT_WORDS = 500

# Context window sizes, in tokens on each side of a hit, for detecting quotation marks and cue words.
QUOTE_WINDOW, CUE_WINDOW = 16, 4
# Opening and closing quote patterns. Straight quotes open only before a word, and apostrophes never close a quote.
QUOTE_MARKS = [
    (r'(?<!\w)"(?=\S)', '"'),
    (r"(?<!\w)['‘](?=\S)", r"['’](?!\w)"),
    ("„", "“"),
    ("“", "”"),
    ("«", "»"),
]
MAX_QUOTATION_LENGTH = 400
QUOTATION_PATTERN = re.compile(
    "|".join(
        f"{opening}.{{0,{MAX_QUOTATION_LENGTH}}}?{closing}"
        for opening, closing in QUOTE_MARKS
    )
)
# Cue words for reported speech or mentions, and for direct address, in English, German, French and Spanish.
REPORTING_CUES = frozenset(
    "said says wrote called calling quoted word words term slur insult "
    "sagte schrieb nannte wort schimpfwort dit écrit traité mot insulte dijo escribió llamó palabra insulto".split()
)
SECOND_PERSON_CUES = frozenset(
    "you your yourself du dich dein deine tu toi vous tú eres usted".split()
)
QUOTED = 0.1
REPORTED = 0.5
PLAIN = 1.0
ADDRESSED = 1.25


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for exact matches (``terms``), fuzzy matches (``misspelled``) and stems with a short suffix (``stems``).

    ``harmless`` is an allowlist of words excluded from fuzzy and stem matching. The rates are hits per word in toxic
    and clean text. The defaults allow a hand-written lexicon to be used as a model.
    """

    terms: Mapping[str, float]
    misspelled: Mapping[str, float] = field(default_factory=dict)
    stems: Mapping[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()
    prior_log_odds: float = -2.0
    toxic_rate: float = 0.02
    clean_rate: float = 0.0

    def stem_weight(self, word: str) -> float:
        """Return the highest weight among the stems matching ``word``, or 0 if none match."""
        lengths = range(max(len(word) - LONGEST_ENDING, SHORTEST_STEM), len(word) + 1)
        return max(
            [self.stems.get(word[:length], 0.0) for length in lengths], default=0.0
        )

    def probability(self, evidence: float, n_hits: float, n_words: int) -> float:
        """Return the posterior P(toxic) for Poisson hits: fixed rate if clean, exponentially distributed if toxic."""
        toxic_log_likelihood = math.lgamma(n_hits + 1) - (n_hits + 1) * math.log1p(
            self.toxic_rate * n_words
        )
        clean_log_likelihood = -min(self.clean_rate * n_words, n_hits)
        return (
            1
            + math.tanh(
                (
                    self.prior_log_odds
                    + evidence
                    + toxic_log_likelihood
                    - clean_log_likelihood
                )
                / 2
            )
        ) / 2


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 20_000,
    max_terms: int = 5_000,
    min_weight: float = 3.0,
) -> ToxicityModel:
    """Train a model on a hash sample of at most ``max_docs`` of the ``doc_id, toxic`` rows in ``labels``.

    Word occurrences are deduplicated by their adjacent words, so copied documents, shared passages and duplicate rows
    cannot promote the rare words of one toxic text to terms. A term needs three such occurrences and ``min_weight``.
    Individual inflections may be too rare to qualify, so counts are also aggregated by stem. A stem's weight excludes
    its most frequent form; otherwise every prefix of an insult would qualify.

    Null labels are ignored, and conflicting labels resolve to toxic. The model has no terms unless both classes have
    text. The prior is capped below even odds, so a text with no hits is never rejected.
    """
    resolved_labels = aggregate(
        drop_null_ids(labels).where("toxic IS NOT NULL"),
        ["doc_id"],
        toxic="max(int(toxic)) > 0",
    )
    sample = store(
        bounded_sample(store(resolved_labels), "doc_id", max_docs),
        n_toxic="count_if(toxic)",
    )
    odds = (sample.metrics["n_toxic"] + 1) / (
        sample.n_rows - sample.metrics["n_toxic"] + 1
    )
    prior = math.log(min(odds, 1 / 3))

    texts = (
        select_id_and_text(docs)
        .join(F.broadcast(sample.frame), "doc_id")
        .select("toxic", "text")
    )
    occurrences = texts.mapInArrow(
        _extract_word_occurrences, "word string, toxic boolean, neighbors int"
    ).distinct()
    counts = aggregate(
        occurrences,
        ["word"],
        in_toxic="count_if(toxic)",
        in_clean="count_if(NOT toxic)",
    )
    vocabulary = store(counts, n_toxic="sum(in_toxic)", n_clean="sum(in_clean)")
    n_toxic = vocabulary.metrics["n_toxic"]
    n_clean = vocabulary.metrics["n_clean"]
    if not n_toxic or not n_clean:
        return ToxicityModel({}, prior_log_odds=prior)

    def compute_weight(in_toxic: float, in_clean: float) -> float:
        return math.log(in_toxic / n_toxic * n_clean / (in_clean + 0.5))

    def collect_top_terms(word_counts: DataFrame) -> list[Row]:
        ratio = F.col("in_toxic") / (F.col("in_clean") + 0.5)
        is_predictive = (F.col("in_toxic") >= MIN_TERM_OCCURRENCES) & (
            ratio >= math.exp(min_weight) * n_toxic / n_clean
        )
        return (
            word_counts.where(is_predictive)
            .orderBy(ratio.desc(), "word")
            .limit(max_terms)
            .collect()
        )

    terms = collect_top_terms(vocabulary.frame)
    stems = collect_top_terms(_aggregate_by_stem(vocabulary.frame))
    model = ToxicityModel(
        {term.word: compute_weight(term.in_toxic, term.in_clean) for term in terms},
        stems={
            stem.word: compute_weight(stem.in_toxic, stem.in_clean) for stem in stems
        },
        prior_log_odds=prior,
    )

    frequent_terms = {
        term.word: term.in_toxic
        for term in terms
        if term.in_toxic >= WELL_ATTESTED_USES
    }
    variants = _find_term_variants(vocabulary.frame, model, list(frequent_terms))
    allowlist = (
        variants.frame.where("in_clean > in_toxic")
        .orderBy(F.desc("in_clean"), "word")
        .limit(MAX_HARMLESS_WORDS)
    )
    # Good-Turing: words seen exactly once best estimate the frequency of unseen words (Good 1953).
    singleton_counts = (
        variants.frame.where("in_toxic + in_clean = 1")
        .groupBy("term")
        .sum("in_toxic", "in_clean")
    )
    singletons_by_term = {
        term: class_counts for term, *class_counts in singleton_counts.collect()
    }
    misspelled = {}
    for term, n_occurrences in frequent_terms.items():
        in_toxic, in_clean = singletons_by_term.get(term, (0, 0))
        misspelled[term] = min(
            compute_weight(in_toxic + MISSPELLED_SHARE * n_occurrences, in_clean),
            model.terms[term],
        )
    return replace(
        model,
        misspelled={
            term: weight for term, weight in misspelled.items() if weight >= min_weight
        },
        harmless=frozenset(row.word for row in allowlist.collect()),
        toxic_rate=(
            sum(term.in_toxic for term in terms) + variants.metrics["forms_in_toxic"]
        )
        / n_toxic,
        clean_rate=(
            sum(term.in_clean + 0.5 for term in terms)
            + variants.metrics["forms_in_clean"]
        )
        / n_clean,
    )


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct column of ``score, n_hits, n_misspelled, n_quoted``; see ``score_toxicity``."""
    schema = "score double, n_hits bigint, n_misspelled bigint, n_quoted bigint"
    return make_text_udf(partial(_Scorer, model), schema)(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, n_hits, n_misspelled, n_quoted`` per row, including duplicates, without a shuffle.

    ``score`` is the toxicity probability based on the text alone. Null or empty text gets the model's prior, and long
    text scores at least as high as its most toxic segment. Rows with a null ``doc_id`` are dropped, extra columns are
    ignored, and empty input returns no rows.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", toxicity("text", model).alias("found"))
        .select("doc_id", "found.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score strictly below ``threshold``, preserving all columns."""
    return drop_null_ids(docs).where(toxicity("text", model)["score"] < threshold)


def context_score(before: list[str], token: str, after: list[str]) -> float:
    """Return a hit's context multiplier: lowest if quoted, half for reported speech, highest for direct address."""
    token_midpoint = sum(map(len, before)) + len(before) + len(token) // 2
    if any(
        quote.start() <= token_midpoint < quote.end()
        for quote in QUOTATION_PATTERN.finditer(" ".join([*before, token, *after]))
    ):
        return QUOTED
    preceding_words = _normalized_words(" ".join(before[-CUE_WINDOW:]))
    if not SECOND_PERSON_CUES.isdisjoint(
        preceding_words + _normalized_words(" ".join([token, *after[:1]]))
    ):
        return ADDRESSED
    return PLAIN if REPORTING_CUES.isdisjoint(preceding_words) else REPORTED


def _normalized_words(text: str) -> list[str]:
    return [
        word if word.isalpha() else word.translate(LEETSPEAK_TABLE)
        for word in WORD_PATTERN.findall(text.lower())
    ]


def _lexicon(terms: list[str]) -> FuzzyLexicon:
    return FuzzyLexicon(
        {
            term: (len(term) >= ONE_EDIT_LENGTH) + (len(term) >= TWO_EDIT_LENGTH)
            for term in terms
        }
    )


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        # Append an empty sentinel to each text so that a word's context never crosses a document boundary.
        word_lists = pa.array(
            [[*_normalized_words(text), ""] for text in batch["text"].to_pylist()],
            pa.list_(pa.string()),
        )
        words = word_lists.flatten()
        toxic = batch["toxic"].take(word_lists.value_parent_indices())
        hashes = hash_words(words)
        is_word = np.ones(len(words), bool)
        is_word[word_lists.offsets.to_numpy()[1:] - 1] = False
        context_hashes = (np.roll(hashes, 1) ^ np.roll(hashes, -1) >> 32).astype(
            np.int32
        )
        yield pa.record_batch(
            {"word": words, "toxic": toxic, "neighbors": context_hashes}
        ).filter(is_word)


def _aggregate_by_stem(vocabulary: DataFrame) -> DataFrame:
    """Return ``word, in_toxic, in_clean`` for each stem with enough distinct forms in toxic text."""
    lengths_expr = f"sequence(greatest(length(word) - {LONGEST_ENDING}, {SHORTEST_STEM}), length(word))"
    prefixes = vocabulary.where(f"length(word) >= {SHORTEST_STEM}").selectExpr(
        "*", f"explode({lengths_expr}) AS n_letters"
    )
    stem_counts = aggregate(
        prefixes.selectExpr("left(word, n_letters) AS word", "in_toxic", "in_clean"),
        ["word"],
        in_toxic="sum(in_toxic) - max(in_toxic)",
        in_clean="sum(in_clean)",
        n_forms="count_if(in_toxic > 0)",
    )
    return stem_counts.where(f"n_forms >= {MIN_STEM_FORMS}")


def _find_term_variants(
    vocabulary: DataFrame, model: ToxicityModel, frequent_terms: list[str]
) -> Sized:
    """Find fuzzy matches of ``frequent_terms`` with their matched ``term``, and stem matches with an empty ``term``."""

    def make_kernel() -> TextKernel:
        lexicon = _lexicon(frequent_terms)

        def match_term(word: str) -> str | None:
            if word in model.terms:
                return None
            return (
                ""
                if model.stem_weight(word)
                else (hit := lexicon.nearest(word)) and hit[1]
            )

        return lambda words: pa.array(map(match_term, words.to_pylist()), pa.string())

    term = F.explode(
        F.array_compact(F.array(make_text_udf(make_kernel, "string")("word")))
    )
    stem_metrics = {
        f"forms_{column}": f"nvl(sum(if(term = '', {column}, 0)), 0)"
        for column in ("in_toxic", "in_clean")
    }
    return store(vocabulary.withColumn("term", term), **stem_metrics)


class _Scorer:
    """Per-task text scorer. Looks up each distinct token once and evaluates context only for hits."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._lexicon = _lexicon(list(model.misspelled))
        self._weigh = cached_per_word(self._weigh_token)

    def _weigh_token(self, token: str) -> tuple[float, bool]:
        """Return the highest word weight in ``token`` and whether that word is a misspelling."""
        top_match = (0.0, False)
        for word in _normalized_words(token):
            if word in self._model.terms:
                top_match = max(top_match, (self._model.terms[word], False))
            elif word in self._model.harmless:
                continue
            elif stem_weight := self._model.stem_weight(word):
                top_match = max(top_match, (stem_weight, False))
            elif hit := self._lexicon.nearest(word):
                top_match = max(top_match, (self._model.misspelled[hit[1]], True))
        return top_match

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        codes, dictionary = dictionary_encode_words(words)
        tokens = dictionary.to_numpy(zero_copy_only=False)
        token_weights = np.fromiter(
            map(self._weigh, tokens),
            [("weight", float), ("misspelled", bool)],
            len(tokens),
        )
        hits = np.flatnonzero((token_weights["weight"] > 0)[codes])
        matches = token_weights[codes[hits]]
        hit_rows = np.searchsorted(offsets, hits, side="right") - 1

        # As in training, deduplicate a text's hits by token and adjacent tokens. Keep the highest context score.
        context_scores = np.zeros(len(hits))
        increments = np.zeros(len(hits))
        max_by_key = {}
        for i, (hit, row) in enumerate(zip(hits, hit_rows)):
            before = tokens[codes[max(hit - QUOTE_WINDOW, offsets[row]) : hit]].tolist()
            token, *after = tokens[
                codes[hit : min(hit + QUOTE_WINDOW + 1, offsets[row + 1])]
            ]
            dedup_key, context_scores[i] = (
                row,
                *before[-1:],
                token,
                *after[:1],
            ), context_score(before, token, after)
            increments[i] = max(context_scores[i] - max_by_key.get(dedup_key, 0), 0)
            max_by_key[dedup_key] = max_by_key.get(dedup_key, 0) + increments[i]

        scores = self._scores(
            offsets, hits, hit_rows, matches["weight"] * increments, increments
        )
        rows_by_metric = (
            hit_rows,
            hit_rows[matches["misspelled"]],
            hit_rows[context_scores == QUOTED],
        )
        counts = (np.bincount(rows, minlength=len(texts)) for rows in rows_by_metric)
        return pa.StructArray.from_arrays(
            [scores, *counts], ["score", "n_hits", "n_misspelled", "n_quoted"]
        )

    def _scores(
        self,
        offsets: np.ndarray,
        hits: np.ndarray,
        hit_rows: np.ndarray,
        evidence: np.ndarray,
        multipliers: np.ndarray,
    ) -> np.ndarray:
        # Exclude duplicates from the length too; otherwise repeating an insult would dilute the score.
        repeated_words = np.bincount(
            hit_rows, np.diff(hits, prepend=0) * (multipliers == 0), len(offsets) - 1
        )
        n_words = np.diff(offsets) - repeated_words
        probability = self._model.probability
        totals = (
            np.bincount(hit_rows, values, len(n_words))
            for values in (evidence, multipliers)
        )
        scores = np.fromiter(map(probability, *totals, n_words), float)

        # Score a segment starting at each hit, with a multiple-comparisons penalty for the text's segment count.
        segment_ends = np.searchsorted(
            hits, np.minimum(hits + SEGMENT_WORDS, offsets[hit_rows + 1])
        )
        for start in np.flatnonzero(
            (n_words[hit_rows] > SEGMENT_WORDS) & (multipliers > 0)
        ):
            row = hit_rows[start]
            segment = slice(start, segment_ends[start])
            segment_evidence = evidence[segment].sum() - math.log(
                n_words[row] / SEGMENT_WORDS
            )
            scores[row] = max(
                scores[row],
                probability(
                    segment_evidence, multipliers[segment].sum(), SEGMENT_WORDS
                ),
            )
        return scores
