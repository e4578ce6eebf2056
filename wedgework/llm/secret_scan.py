"""Detect credentials and classify them as likely live secrets or copied examples based on ownership.

A key found under many owners likely comes from a tutorial; a key found under a single owner probably belongs to them.
The scan uses only built-in Spark expressions. Candidates are stored and compared only as hashes.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.llm.corpus import select_id_and_text
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate
from wedgework.plans.joins import HotKeys, skew_join


class SecretRule(NamedTuple):
    """A regex rule whose matches count if capture group ``value_group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    value_group: int
    min_length: int


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Matches of these rules are always reported.
BASE_RULES = (
    SecretRule("assign", ASSIGNMENT_PATTERN, 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Matches any long token containing a digit. This is a weak signal, so it is reported only when classified as live.
OWNED_RULE = SecretRule(
    "owned", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}", 0, 20
)
RULES = (*BASE_RULES, OWNED_RULE)
# All characters the rules allow in a secret value.
VALUE_CHARACTERS = string.ascii_letters + string.digits + "+/_.=-"

# Common placeholders used in place of real credentials.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{6}|0{8}|12345678"


def scan_secrets(
    docs: DataFrame,
    repository: str = "source",
    owner: str = "substring_index(source, '/', 1)",
    example_owners: int = 3,
    example_repositories: int = 10,
    min_entropy: float = 3.0,
) -> DataFrame:
    """Return one row per finding: ``doc_id, kind, start, value_start, end, secret_hash, entropy, n_repositories,
    n_owners, verdict``.

    Each rule produces non-overlapping matches from left to right. Offsets are zero-based, in code points;
    ``start:end`` is the full match and ``value_start:end`` is the secret. ``repository`` and ``owner`` are SQL
    expressions over ``docs`` that by default parse ``source`` as ``owner/name``. The first matching verdict applies:

    * ``example``: a placeholder, or found under at least ``example_owners`` owners, or under multiple owners in at
      least ``example_repositories`` repositories;
    * ``shared``: found under multiple owners;
    * ``live``: has at least ``min_entropy`` bits per character and contains a letter;
    * ``weak``: anything else.

    Null counts as a distinct owner or repository. Findings from duplicate rows are deduplicated, and copies within a
    repository do not inflate the counts. Texts are never truncated. Null or empty texts, rows with a null ``doc_id``
    and empty input produce no findings. Other columns are ignored.
    """
    texts = select_id_and_text(
        docs, F.expr(repository).alias("repository"), F.expr(owner).alias("owner")
    )
    candidates = store(_matches_to_findings(_extract_matches(texts))).frame

    repo_stats = aggregate(
        candidates, ["secret_hash", "owner", "repository"], n_places="count(1)"
    )
    owner_stats = aggregate(
        repo_stats,
        ["secret_hash", "owner"],
        n_repositories="count(1)",
        n_places="sum(n_places)",
    )
    agg_exprs = {
        "n_repositories": "sum(n_repositories)",
        "n_owners": "count(1)",
        "n_places": "sum(n_places)",
    }
    secret_stats = store(aggregate(owner_stats, ["secret_hash"], **agg_exprs))

    verdict_expr = f"""CASE
        WHEN placeholder OR n_owners >= {example_owners} THEN 'example'
        WHEN n_owners > 1 THEN if(n_repositories >= {example_repositories}, 'example', 'shared')
        WHEN entropy >= {min_entropy} AND has_letter THEN 'live'
        ELSE 'weak' END AS verdict"""
    hot_keys = HotKeys(secret_stats.frame, ["secret_hash"], weight="n_places")
    classified = skew_join(
        candidates, secret_stats, ["secret_hash"], hot=hot_keys
    ).selectExpr(
        "doc_id",
        "kind",
        "start",
        "value_start",
        "end",
        "secret_hash",
        "entropy",
        "n_repositories",
        "n_owners",
        verdict_expr,
    )
    return classified.where(f"kind != '{OWNED_RULE.kind}' OR verdict = 'live'")


def _case_by_rule(build_expr: Callable[[SecretRule], Column | int | str]) -> Column:
    """Select ``build_expr(rule)`` based on each row's ``rule_no``, so regex patterns stay literals in the plan."""
    return F.coalesce(
        *(
            F.when(F.col("rule_no") == rule_idx, build_expr(rule))
            for rule_idx, rule in enumerate(RULES)
        )
    )


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return all matches of each rule, with the length of the ``gap`` since that rule's previous match."""
    matches_by_rule = F.array(
        *(F.regexp_extract_all("text", F.lit(rule.pattern), 0) for rule in RULES)
    )
    matched = texts.select(
        "*", F.posexplode(matches_by_rule).alias("rule_no", "match")
    ).where("size(match) > 0")
    gap_texts = _case_by_rule(lambda rule: F.split("text", rule.pattern))
    with_gaps = matched.withColumns(
        {
            "gap": F.transform(F.slice(gap_texts, 1, F.size("match")), F.length),
            "version": F.xxhash64("text"),
        }
    )
    key_cols = ["doc_id", "repository", "owner", "version", "rule_no"]
    exploded = with_gaps.select(
        *key_cols, F.posexplode(F.arrays_zip("match", "gap")).alias("match_no", "found")
    )
    return exploded.select(*key_cols, "match_no", "found.*").distinct()


def _matches_to_findings(matches: DataFrame) -> DataFrame:
    """Convert gaps to offsets, drop invalid or redundant matches, and replace each value with its hash and features."""
    text_window = Window.partitionBy("doc_id", "repository", "owner", "version")
    rule_window = Window.partitionBy(
        "doc_id", "repository", "owner", "version", "rule_no"
    ).orderBy("match_no")
    with_offsets = (
        matches.withColumn(
            "end", F.sum(F.col("gap") + F.length("match")).over(rule_window)
        )
        .withColumn("start", F.col("end") - F.length("match"))
        .withColumn(
            "value",
            _case_by_rule(
                lambda rule: F.regexp_extract("match", rule.pattern, rule.value_group)
            ),
        )
        .where(F.length("value") >= _case_by_rule(lambda rule: rule.min_length))
    )
    is_base_rule = F.col("rule_no") < len(BASE_RULES)
    max_base_end = F.max(F.when(is_base_rule, F.col("end")).otherwise(0)).over(
        text_window.orderBy("start", "rule_no")
    )
    return (
        with_offsets.withColumn("base_reach", max_base_end)
        .where(is_base_rule | (F.col("end") > F.col("base_reach")))
        .select(
            "doc_id",
            "repository",
            "owner",
            _case_by_rule(lambda rule: rule.kind).alias("kind"),
            "start",
            (F.col("end") - F.length("value")).alias("value_start"),
            "end",
            F.sha2("value", 256).alias("secret_hash"),
            _entropy(F.col("value")).alias("entropy"),
            F.col("value").rlike(PLACEHOLDER_PATTERN).alias("placeholder"),
            F.col("value").rlike("[A-Za-z]").alias("has_letter"),
        )
    )


def _entropy(value: Column) -> Column:
    """Compute Shannon entropy in bits per character, iterating over the alphabet to avoid splitting large values."""
    chars = F.filter(
        F.split(F.lit(VALUE_CHARACTERS), ""), lambda char: F.contains(value, char)
    )
    probabilities = F.transform(
        chars, lambda char: 1 - F.length(F.replace(value, char)) / F.length(value)
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
