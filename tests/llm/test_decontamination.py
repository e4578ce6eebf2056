"""Tests for benchmark leak detection on injected leaks and the test dataset. Inline test texts are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.tables import frame, read_rows
from wedgework.llm import decontamination, queries
from wedgework.llm.decontamination import (
    LeakSettings,
    lcs_length,
    drop_contaminated,
    find_leaks,
    find_matches,
)
from wedgework.llm.latent_space import PASSAGE_WORDS, truncated_svd

BENCHMARK_SCHEMA = "item_id bigint, text string"


def collect_leak_pairs(leaks):
    return to_sorted_rows(leaks.select("doc_id", "item_id"))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_lcs_length_matches_dynamic_programming(left, right):
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        table[i + 1, j + 1] = max(
            table[i, j + 1], table[i + 1, j], table[i, j] + (left[i] == right[j])
        )
    assert lcs_length(left, right) == table[-1, -1]


def test_distributed_svd_finds_leading_subspace(spark):
    rng, n_terms = np.random.default_rng(0), 600
    codes = (
        rng.integers(6, size=(900, 1)) * 100 + rng.zipf(1.5, (900, PASSAGE_WORDS)) % 100
    )
    idf = np.append(rng.uniform(1, 2, n_terms), [1, 0]).astype(np.float32)
    passages = spark.createDataFrame(
        [(row, 1.0) for row in codes.tolist()], "codes array<int>, weight double"
    )
    matrix = (
        np.array([np.bincount(row, minlength=n_terms) for row in codes]) * idf[:n_terms]
    )
    exact = np.linalg.svd(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    values, vectors = truncated_svd(passages, idf, 6, seed=0)
    assert (
        values == pytest.approx(exact.S[:6], rel=0.01)
        and np.linalg.svdvals(exact.Vh[:6] @ vectors).min() > 0.99
    )


def test_svd_includes_every_corpus_passage(spark, monkeypatch):
    fits, n_docs = [], 30_000
    monkeypatch.setattr(
        decontamination,
        "truncated_svd",
        lambda *args: fits.append(truncated_svd(*args)) or fits[-1],
    )
    docs = spark.range(0, n_docs, 1, 3).selectExpr(
        "id AS doc_id", "concat('word', least(id, 20)) AS text"
    )
    find_leaks(
        docs, frame(spark, BENCHMARK_SCHEMA, [(n, f"word{n}") for n in range(20)])
    )
    ((values, _),) = fits
    assert values**2 - 1 == pytest.approx(
        [decontamination.CORPUS_WEIGHT * 20 / n_docs] * 20, rel=0.02
    )


def test_contamination_report_matches_substring_search(spark, medium_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [normalize(text) for (text,) in read_rows(medium_dir, "benchmark", "text")]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text")
    }
    expected = sorted(
        (doc_id, sum(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        to_sorted_rows(
            queries.contamination_report(spark, medium_dir).select("doc_id", "n_items")
        )
        == expected
    )


@pytest.mark.parametrize(
    "leak_settings", [LeakSettings(), LeakSettings(rank=48, block_bytes=40_000)]
)
def test_detects_copies_and_paraphrases_at_every_offset(spark, leak_settings):
    rng = random.Random(0)
    items = [
        random_text(rng.choice([12, 20, 45, 130]), f"item{n}").split()
        for n in range(200)
    ]
    copies = [
        f"{random_text(n, n)} {', '.join(words).upper()}! {random_text(n % 7 * 9, -n)}"
        for n, words in enumerate(items)
    ]
    paraphrases = [
        " ".join(
            "put otherwise" if i % 5 == 2 else word for i, word in enumerate(words)
        )
        for words in items
    ]
    shuffled = [
        " ".join(rng.sample(words, len(words))) for words in items if len(words) > 40
    ]
    texts = copies + [
        f"{random_text(n, n)} {text} {random_text(30, -n)}"
        for n, text in enumerate(paraphrases)
    ]
    docs = documents(
        spark, texts + shuffled + [random_text(400, f"clean{n}") for n in range(200)]
    )
    leaks = set(
        collect_leak_pairs(
            find_leaks(
                docs,
                frame(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items))),
                leak_settings,
            )
        )
    )
    assert {(n, n) for n in range(200)} <= leaks <= {
        (n, n % 200) for n in range(400)
    } and len(leaks) >= 390


def test_loose_paraphrase_is_leak_only_with_answer(spark):
    question = random_text(40, "question")
    paraphrase = " ".join(
        "other" if i % 3 == 0 else word for i, word in enumerate(question.split())
    )
    benchmark = frame(
        spark, f"{BENCHMARK_SCHEMA}, answer string", [(7, question, "Quixlotl 42")]
    )
    docs = documents(
        spark,
        [
            f"{paraphrase} so it is quixlotl, 42",
            f"{paraphrase} who knows",
            question,
            random_text(3000, 0),
        ],
    )
    assert collect_leak_pairs(find_leaks(docs, benchmark)) == [(0, 7), (2, 7)]


def test_detects_long_excerpt_but_not_short_phrase_of_long_item(spark):
    words = random_text(3000, "article").split()
    docs = documents(
        spark,
        [
            f"{random_text(200, n)} {' '.join(words[1234 : 1234 + n])} {random_text(200, -n)}"
            for n in (100, 9)
        ],
    )
    assert collect_leak_pairs(
        find_leaks(docs, frame(spark, BENCHMARK_SCHEMA, [(1, " ".join(words))]))
    ) == [(0, 1)]


def test_short_item_requires_exact_match_unlikely_by_chance(spark):
    benchmark = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(1, "Who tamed Quixlotl first?"), (2, "ba de"), (3, "quixlotl")],
    )
    phrases = [
        "who TAMED quixlotl, first",
        "who tamed the quixlotl first",
        "first quixlotl tamed who",
        "ba de",
    ]
    texts = [
        f"{random_text(n, n)} {phrases[n % 4]} {random_text(n % 3 * 40, -n)}"
        for n in range(40)
    ]
    docs = documents(spark, texts + [random_text(400, f"clean{n}") for n in range(100)])
    leaks = find_leaks(docs, benchmark).select("doc_id", "item_id", "first_word")
    assert to_sorted_rows(leaks) == [(n, 1, n) for n in range(0, 40, 4)]


@pytest.mark.parametrize("n_docs", [7_000, 700_000])
def test_short_item_detection_is_independent_of_corpus_size(spark, n_docs):
    word_expr = "nvl(get(array('who', 'tamed', 'quixlotl'), int(id % 70)), 'filler')"
    docs = spark.range(-1, n_docs, 1, 3).selectExpr(
        "id AS doc_id", f"if(id < 0, 'who tamed quixlotl', {word_expr}) AS text"
    )
    assert collect_leak_pairs(
        find_leaks(docs, frame(spark, BENCHMARK_SCHEMA, [(1, "Who tamed Quixlotl?")]))
    ) == [(-1, 1)]


def test_frequently_leaked_short_item_is_not_treated_as_common(spark):
    texts = [
        f"{random_text(n, n)} who tamed quixlotl {random_text(n % 3 * 9, -n)}"
        for n in range(50)
    ]
    docs = documents(spark, texts + [random_text(40, f"clean{n}") for n in range(100)])
    assert collect_leak_pairs(
        find_leaks(docs, frame(spark, BENCHMARK_SCHEMA, [(1, "Who tamed Quixlotl?")]))
    ) == [(n, 1) for n in range(50)]


def test_short_item_of_common_words_is_reported_without_dropping_documents(
    spark, tmp_path
):
    items = ["ba de", "fi"]
    texts = [random_text(3 * n, n) for n in range(200)]
    docs = documents(spark, texts).select("doc_id", "text")
    benchmark = frame(spark, BENCHMARK_SCHEMA, enumerate(items))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    report = queries.contamination_report(spark, str(tmp_path))
    expected = [
        (n, False, 0, sum(f" {item} " in f" {text} " for item in items))
        for n, text in enumerate(texts)
    ]
    assert (
        to_sorted_rows(
            report.select("doc_id", "contaminated", "n_items", "n_common_items")
        )
        == expected
    )
    assert {row[-1] for row in expected} == {0, 1, 2} and drop_contaminated(
        docs, benchmark
    ).count() == 200


def test_detects_item_surrounded_by_repeated_word(spark):
    words = random_text(15, "item").split()
    filler_words = [f"junk{n} " for n in range(32)]
    variants = [" ".join(words), " ".join([*words[:7], "otherwise", *words[8:]])]
    texts = [
        f"{word * (32 + n // 2)}{variants[n % 2]} {word * 40}"
        for n, word in enumerate(filler_words)
    ]
    docs = documents(spark, texts + [random_text(100, f"clean{n}") for n in range(30)])
    benchmark = frame(
        spark, BENCHMARK_SCHEMA, [(1, variants[0]), (2, "".join(filler_words))]
    )
    assert collect_leak_pairs(find_leaks(docs, benchmark)) == [
        (n, 1) for n in range(32)
    ]


def test_long_ngram_overlap_is_leak_without_item_ending(spark):
    items = [
        random_text(n_words, f"item{n_words}").split() for n_words in (30, 59, 96, 300)
    ]
    excerpts = [
        (n, words[: int(0.7 * min(len(words), 96))]) for n, words in enumerate(items)
    ]
    excerpts += [
        (n, items[n][start : start + size])
        for size in (13, 12)
        for n in (2, 3)
        for start in range(0, 80, 5)
    ]
    texts = [
        f"{random_text(n, n)} quote {' '.join(words)} unquote {random_text(40, -n)}"
        for n, (_, words) in enumerate(excerpts)
    ]
    leaks = find_leaks(
        documents(spark, texts),
        frame(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items))),
    )
    expected = [
        (n, item_id, n + 1)
        for n, (item_id, words) in enumerate(excerpts)
        if len(words) >= 13
    ]
    assert to_sorted_rows(leaks.select("doc_id", "item_id", "first_word")) == expected


def test_long_ngram_of_common_words_matches_but_is_not_leak(spark):
    ngram = "ba de fi go " * 4
    docs = documents(
        spark,
        [f"quote {ngram} unquote"] + [random_text(400, f"clean{n}") for n in range(20)],
    )
    matches = find_matches(
        docs, frame(spark, BENCHMARK_SCHEMA, [(1, ngram + random_text(40, "item"))])
    )
    assert to_sorted_rows(matches.select("doc_id", "item_id", "is_leak")) == [
        (0, 1, False)
    ]


def test_cosine_similarity_matches_reference(spark):
    words = random_text(24, "item").split()
    paraphrase = [f"other{i}" if i % 5 == 2 else word for i, word in enumerate(words)]
    texts = [
        words,
        paraphrase,
        *(random_text(30, f"clean{n}").split() for n in range(100)),
    ]
    idf = {
        word: np.log((len(texts) + 2) / (sum(word in text for text in texts) + 1))
        for word in words
    }

    def idf_norm(terms):
        return np.linalg.norm(
            [idf.get(term, np.median(list(idf.values()))) for term in set(terms)]
        )

    expected = (
        idf_norm(set(words) & set(paraphrase)) ** 2
        / idf_norm(words)
        / idf_norm(paraphrase)
    )
    leaks = find_leaks(
        documents(spark, map(" ".join, texts)),
        frame(spark, BENCHMARK_SCHEMA, [(1, " ".join(words))]),
    )
    assert dict(to_sorted_rows(leaks.select("doc_id", "cosine"))) == pytest.approx(
        {0: 1, 1: expected}, rel=1e-5
    )


def test_edge_case_rows_in_corpus_and_benchmark(spark):
    items = [
        (1, LONG_TEXT[-200:]),
        (2, random_text(90, 2)),
        (2, random_text(90, 2)),
        (None, random_text(90, 2)),
    ]
    items += [(3, None), (4, ""), (5, "solo")]
    docs = make_edge_case_documents(spark)
    benchmark = frame(spark, BENCHMARK_SCHEMA, items)
    assert collect_leak_pairs(find_leaks(docs, benchmark)) == [
        (6, 2),
        (6, None),
        (7, 2),
        (7, None),
        (8, 1),
    ]
    assert to_sorted_rows(drop_contaminated(docs, benchmark)) == to_sorted_rows(
        docs.where("doc_id NOT IN (6, 7, 8)")
    )


def test_empty_tables(spark):
    assert (
        collect_leak_pairs(
            find_leaks(
                documents(spark, []),
                frame(spark, BENCHMARK_SCHEMA, [(1, random_text(20, 1))]),
            )
        )
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, ["some text", None]), frame(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 2
    )
