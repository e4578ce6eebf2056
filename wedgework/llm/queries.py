"""Predefined jobs that each apply one operator, with production settings, to a full table in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.llm.corpus import drop_null_ids, in_fold, read_corpus_table
from wedgework.llm.decontamination import find_matches
from wedgework.llm.language_id import identify_languages, fit_language_filters
from wedgework.llm.mixing import MixSettings, sample_mixture
from wedgework.llm.neighbors import SearchSettings, nearest_neighbors
from wedgework.llm.secret_scan import BASE_RULES, RULES, scan_secrets
from wedgework.llm.sharding import assign_shards
from wedgework.llm.simhash import group_near_duplicates
from wedgework.llm.substring_dedup import remove_repeated_passages
from wedgework.llm.token_counts import count_tokens
from wedgework.llm.toxicity import THRESHOLD, train_toxicity_model, score_toxicity
from wedgework.plans.groups import aggregate

DEFAULT_VOCABULARY = "piece_bpe_32k.model"


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind and verdict, a hash of the base-rule spans, and all ``spans``.

    Each span is ``kind:start:end`` for a full match. Spans are sorted by start, then by rule, and comma-separated.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    rule_no = F.array_position(F.lit([rule.kind for rule in RULES]), F.col("kind"))
    findings = scan_secrets(docs).withColumn("rule_no", rule_no)
    agg_expr = "sort_array(collect_set(struct(start, rule_no, end, kind, verdict)))"
    joined = (
        drop_null_ids(docs)
        .select("doc_id")
        .join(aggregate(findings, ["doc_id"], found=agg_expr), "doc_id", "left")
    )

    def count_expr(condition: str) -> str:
        return f"bigint(size(filter(found, f -> {condition})))"

    def spans_expr(condition: str) -> str:
        spans = f"transform(filter(found, f -> {condition}), f -> concat_ws(':', f.kind, f.start, f.end))"
        return f"array_join({spans}, ',')"

    return joined.selectExpr("doc_id", "nvl(found, array()) AS found").selectExpr(
        "doc_id",
        *(
            count_expr(f"f.kind = '{rule.kind}'") + f" AS n_{rule.kind}"
            for rule in BASE_RULES
        ),
        f"sha2({spans_expr(f'f.rule_no <= {len(BASE_RULES)}')}, 256) AS base_sha256",
        spans_expr("true") + " AS spans",
        spans_expr("f.verdict = 'live'") + " AS live_spans",
        *(
            count_expr(f"f.verdict = '{verdict}'") + f" AS n_{verdict}"
            for verdict in ("live", "shared", "example")
        ),
    )


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing ``n_shards`` by bytes and co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would require repacking.
    """
    manifest = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards=n_shards
    )
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def temperature_mix(
    spark: SparkSession, data_dir: str, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Sample a training mixture with temperature-scaled source weights, by default the same size as the corpus."""
    return sample_mixture(read_corpus_table(spark, data_dir, "documents"), settings)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters fitted without the 25% ``held_out`` split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_filters(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word runs seen in earlier documents; report word counts, the remaining text's hash and removed spans."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=50
    )
    spans = "array_join(transform(removed, span -> concat_ws(':', span.start, span.end)), ',') AS removed_spans"
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256", spans
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using a model trained without the labels of the 20% ``held_out`` split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_hits",
        "n_misspelled",
        "n_quoted",
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbors(
        vectors, vectors.where("vec_id % 20 = 0"), SearchSettings(k=20)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (three-word shingles) and connected component at Hamming distance <= 2."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked benchmark item count, and evidence for its best-covered leak.

    ``n_common_items`` counts additional items that match verbatim but whose wording is too common to indicate a leak.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_matches(docs, read_corpus_table(spark, data_dir, "benchmark"))
    best_match = "min_by(struct(item_id, first_word, cosine, lcs_share, answer_share), struct(-lcs_share, item_id))"
    counts = {"n_items": "count_if(is_leak)", "n_common_items": "count_if(NOT is_leak)"}
    per_doc = aggregate(
        matches, ["doc_id"], **counts, fullest=f"{best_match} FILTER (WHERE is_leak)"
    )
    joined = (
        drop_null_ids(docs)
        .select("doc_id")
        .join(per_doc, "doc_id", "left")
        .fillna(0, list(counts))
    )
    return joined.selectExpr(
        "doc_id",
        "n_items > 0 AS contaminated",
        "n_items",
        "fullest.*",
        "n_common_items",
    )


def token_totals(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count unigram tokens per document. The default vocabulary is loaded from the ``TOKENIZER_DIR`` directory."""
    model_path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), model_path)
