"""The corpus table reader and document transformations shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.plans.checkpoints import Sized
from wedgework.sources.folders import as_pattern

SAMPLE_HASH_BUCKETS = 1 << 52


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(as_pattern(f"{data_dir}/{table_name}.parquet"))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where("doc_id IS NOT NULL")


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id, text`` and any ``extra_cols``, dropping null ids and replacing null text with an empty string."""
    return drop_null_ids(docs).select(
        F.expr("bigint(doc_id) AS doc_id"), F.expr("nvl(text, '') AS text"), *extra_cols
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest row per ``doc_id``, with the original row count as ``n_rows``."""
    value_struct = F.struct(*(name for name in df.columns if name != "doc_id"))
    deduplicated = df.groupBy("doc_id").agg(
        F.min(value_struct).alias("values"), F.count("*").alias("n_rows")
    )
    return deduplicated.select("doc_id", "values.*", "n_rows")


def passthrough_columns(docs: DataFrame, *excluded_cols: str) -> list[Column]:
    """Return all columns except ``excluded_cols``, bound to ``docs`` so they stay unambiguous after a join."""
    return [
        docs[f"`{name.replace('`', '``')}`"]
        for name in docs.columns
        if name.lower() not in excluded_cols
    ]


def in_fold(n_folds: int, fold: int) -> Column:
    """Build a predicate that selects one of ``n_folds`` deterministic folds by the CRC-32 of ``doc_id`` as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def in_sample(fraction: Column | float, key_col: str = "doc_id") -> Column:
    """Build a predicate that samples approximately ``fraction`` of the keys.

    Sampling is hash-based, so partitioning and task retries do not affect the result.
    """
    return (
        F.pmod(F.xxhash64(key_col, F.lit("sample")), F.lit(SAMPLE_HASH_BUCKETS))
        / SAMPLE_HASH_BUCKETS
        < fraction
    )


def bounded_sample(sized_frame: Sized, key_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of a unique key.

    Prefiltering keeps each task from contributing ``max_rows`` candidates to the final limit.
    """
    candidates = sized_frame.frame.where(
        in_sample((1.2 * max_rows + 30) / max(sized_frame.n_rows, 1), key_col)
    )
    return candidates.orderBy(F.xxhash64(key_col), key_col).limit(max_rows)
