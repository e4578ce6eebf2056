"""Input table schemas and helpers for reading and writing Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.sources.folders import read_parquet

SCHEMAS = {
    "graph_edges": "src bigint, dst bigint, shard int",
    "edge_files": "file_id bigint, file_path string",
    "edge_lines": "file_id bigint, line_no bigint, line_text string",
    "edge_changes": (
        "change_id bigint, src bigint, dst bigint, kind string, changed_at timestamp, received_at timestamp"
    ),
    "circle_members": "circle_id bigint, vertex_id bigint",
    "candidate_pairs": "pair_id bigint, src bigint, dst bigint, accepted boolean",
    "vertex_labels": "vertex_id bigint, is_fake boolean",
    "hash_draws": "trial bigint, hash_a bigint, hash_b bigint",
    "run_requests": "request_id bigint, file_path string, n_colors bigint, n_trials bigint",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_partkey bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return read_parquet(spark, SCHEMAS[name], f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.partitionBy(list(partition_by)).parquet(path)
    return read_parquet(df.sparkSession, df.schema, path).selectExpr(*df.columns)
