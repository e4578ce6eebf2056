"""From raw documents to training shards: drop toxic, duplicated and leaked texts, rebalance the sources, and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. Every stage treats null text as empty, processes long text without truncation, drops rows with a
null ``doc_id``, passes extra columns through regardless of their names, and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wedgework.llm.corpus import read_corpus_table
from wedgework.llm.decontamination import drop_contaminated
from wedgework.llm.mixing import MixSettings, mix_documents
from wedgework.llm.sharding import shard_documents, write_shards
from wedgework.llm.simhash import drop_near_duplicates
from wedgework.llm.toxicity import drop_toxic, train_toxicity_model
from wedgework.plans.checkpoints import store_table
from wedgework.session import build_session

# Upsampling would reintroduce duplicates after deduplication, so rebalance by downsampling to 80% of the tokens.
MIX = MixSettings(budget_share=0.8, max_epochs=1.0)
N_SHARDS = 16


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the rows it flags. Duplicates get the same result."""
    model = train_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical and near-identical texts, keeping one row per group: the one with the lowest ``doc_id``."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of any document that contains a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources, downsampling the largest ones the most. Null is treated as a separate source."""
    return mix_documents(docs, MIX)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, overwriting any existing columns with those names."""
    return shard_documents(docs, n_shards=N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``.

    Each result is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes at most
    part of one stage. A stage's checkpoint is deleted once the next one is complete.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = store_table(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = checkpoint.frame
        previous_checkpoint = checkpoint
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
