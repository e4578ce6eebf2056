"""Temperature sampling: flatten the token distribution across sources and sample documents within a token budget.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``. An exponent of 1 preserves the corpus
distribution, and 0 weights all sources equally. Lowering it increases both entropy and the upsampling of small sources.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm.corpus import (
    select_id_and_text,
    drop_null_ids,
    deduplicate_by_id,
    passthrough_columns,
)
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate
from wedgework.plans.joins import HotKeys, join_by_size, skew_join

BISECTION_STEPS = 50
# The default target entropy lies this fraction of the way from the corpus entropy to the maximum.
DEFAULT_FLATTENING = 0.75
# Cumulative sums are computed within each of 2 ** STRETCH_BITS range buckets of a permutation, then across buckets.
STRETCH_BITS = 16


@dataclass(frozen=True)
class MixSettings:
    """Token budget and sampling settings for a mixture.

    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` of the corpus. The exponent is the largest whose
    weights reach ``target_entropy`` bits, increased if needed so that no source is read more than ``max_epochs`` times.
    """

    budget_tokens: int | None = None
    budget_share: float = 1.0
    target_entropy: float | None = None
    max_epochs: float = 4.0
    block_tokens: int = 16_384
    seed: int = 42

    def __post_init__(self):
        if (
            min(self.budget_share, self.max_epochs, self.block_tokens) <= 0
            or (self.budget_tokens or 0) < 0
        ):
            raise ValueError("the budget, max_epochs and block_tokens must be positive")


def choose_exponent(
    tokens: np.ndarray, n_sources: np.ndarray, budget: float, settings: MixSettings
) -> float:
    """Choose the sampling exponent for a corpus in which ``n_sources[i]`` sources have ``tokens[i]`` tokens each."""
    if budget > settings.max_epochs * (tokens @ n_sources):
        raise ValueError(
            "the budget needs more than max_epochs passes over the whole corpus"
        )

    def weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (tokens**exponent @ n_sources)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ n_sources

    target = settings.target_entropy
    if target is None:
        target = entropy(1) + DEFAULT_FLATTENING * (entropy(0) - entropy(1))
    entropy_bound = _bisect_threshold(lambda exponent: entropy(exponent) <= target)
    epoch_bound = _bisect_threshold(
        lambda exponent: (budget * weights(exponent) / tokens).max()
        <= settings.max_epochs
    )
    return max(entropy_bound, epoch_bound)


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Binary search [0, 1] for the smallest value that satisfies ``predicate``. Return 1 if there is none."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high if low else 0.0


def sample_mixture(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Sample documents to fill each source's token quota, returning one row per sample.

    Output columns: ``doc_id, source, n_tokens, epoch, block, source_offset, position, weight, quota, exponent``.

    A source's documents are hashed into blocks of about ``block_tokens``. Each epoch reads the blocks in a new seeded
    order, until the source's token ``quota`` is met to within half a document. ``source_offset`` counts the tokens
    already sampled from the source, and ordering by ``position, source, source_offset`` interleaves the sources' blocks
    evenly. ``tokens`` gives each row's token count and defaults to the word count; null or negative values count as 0.

    A null source is treated as a separate source, and sources without tokens are never sampled. Rows are deduplicated
    by ``doc_id``, and ordering ties are broken by ascending ``doc_id``. Documents are never truncated. Extra columns
    and rows with a null ``doc_id`` are ignored. Empty input produces an empty result.

    No text is shuffled. Only the distinct per-source token totals are collected to the driver, and there are fewer
    than ``sqrt(2 * total corpus tokens)`` of those.
    """
    tokens = (
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
        if tokens is None
        else tokens
    )
    doc_sizes = select_id_and_text(
        docs, "source", F.greatest(tokens.cast("bigint"), F.lit(0)).alias("n_tokens")
    ).drop("text")
    keyed = deduplicate_by_id(doc_sizes).selectExpr(
        *doc_sizes.columns, "nvl(concat('=', source), '') AS source_key"
    )
    rows = store(keyed).frame
    sources = store(
        aggregate(
            rows, ["source_key"], supply="sum(n_tokens)", n_docs="count(1)"
        ).where("supply > 0")
    )

    hot_keys = HotKeys(sources.frame, ["source_key"], weight="n_docs")
    weighted = _with_quotas(
        skew_join(rows, sources, ["source_key"], hot=hot_keys), sources.frame, settings
    )
    n_blocks = f"ceil(greatest(supply, n_docs) / {settings.block_tokens})"
    candidates = (
        weighted.where("quota > 0")
        .selectExpr("*", "explode(sequence(0L, (quota - 1) DIV supply)) AS epoch")
        .selectExpr(
            "*", f"pmod(xxhash64(doc_id, {settings.seed}), {n_blocks}) AS block"
        )
        .selectExpr(
            "*", f"xxhash64(source_key, epoch, block, {settings.seed}) AS block_order"
        )
    )
    within_quota = (
        "epoch < quota DIV supply OR 2 * source_offset + n_tokens <= 2 * quota"
    )
    columns = [
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "source_offset",
        "block_offset / quota AS position",
    ]
    return (
        _with_offsets(candidates, settings.seed)
        .where(within_quota)
        .selectExpr(*columns, "weight", "quota", "exponent")
    )


def mix_documents(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` once for every time ``sample_mixture`` samples its ``doc_id``."""
    sample_counts = store(
        aggregate(
            sample_mixture(docs, settings, tokens), ["doc_id"], n_draws="int(count(1))"
        )
    )
    payloads = drop_null_ids(docs).select(
        "doc_id", F.struct(*passthrough_columns(docs)).alias("payload")
    )
    return join_by_size(payloads, sample_counts, ["doc_id"]).selectExpr(
        "inline(array_repeat(payload, n_draws))"
    )


def _with_quotas(df: DataFrame, sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``exponent``, plus the ``weight`` and token ``quota`` derived from the source's token total (``supply``)."""
    histogram = sources.groupBy("supply").count().toArrow().sort_by("supply")
    tokens, n_sources = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    budget = (
        settings.budget_share * (tokens @ n_sources)
        if settings.budget_tokens is None
        else settings.budget_tokens
    )
    exponent = (
        choose_exponent(tokens, n_sources, budget, settings) if len(tokens) else 1.0
    )
    weight = F.pow("supply", exponent) / float(tokens**exponent @ n_sources or 1)
    quota = F.least(
        F.floor(weight * float(budget) + 0.5),
        F.floor(F.col("supply") * float(settings.max_epochs)),
    )
    return df.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _with_offsets(candidates: DataFrame, seed: int) -> DataFrame:
    """Add per-source token offsets for each row and its block, without shuffling a whole source to one partition."""
    bucket_keys = ["source_key", "epoch", "stretch"]
    bucketed = candidates.selectExpr(
        "*", f"shiftright(block_order, {64 - STRETCH_BITS}) AS stretch"
    )
    bucket_offsets = aggregate(bucketed, bucket_keys, n="sum(n_tokens)").selectExpr(
        *bucket_keys,
        "sum(n) OVER (PARTITION BY source_key, epoch ORDER BY stretch) - n AS stretch_offset",
    )
    cumsum_sql = f"epoch * supply + stretch_offset + sum(n_tokens) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY"
    offsets = bucketed.join(bucket_offsets, bucket_keys).selectExpr(
        "*",
        f"{cumsum_sql} block_order, block, xxhash64(doc_id, epoch, {seed}), doc_id) - n_tokens AS source_offset",
    )
    return offsets.selectExpr(
        "*",
        f"min(source_offset) OVER (PARTITION BY {', '.join(bucket_keys)}, block) AS block_offset",
    )
