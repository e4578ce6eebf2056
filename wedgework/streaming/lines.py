"""Streaming ingestion of edge-list lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators.graph import undirected
from wedgework.sources.edge_lists import validate_lines
from wedgework.sources.keyed_table import KeyedTable
from wedgework.streaming.base import StreamJob


class LineIngest(StreamJob):
    """Ingests a stream of ``file_id, line_no, line_text`` into the ``edges``, ``quarantine`` and ``counts`` tables.

    Edges are deduplicated in Spark's state store, so a batch never scans the edge table to identify new edges.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edges = KeyedTable(
            spark,
            f"{folder}/edges",
            "file_id bigint, u bigint, v bigint",
            ["file_id", "u", "v"],
        )
        quarantine_schema = (
            "file_id bigint, line_no bigint, line_text string, reason string"
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", quarantine_schema, ["file_id", "line_no"]
        )
        counts_schema = "file_id bigint, n_lines bigint, n_bad bigint, n_loops bigint, n_edges bigint"
        self.counts = KeyedTable(spark, f"{folder}/counts", counts_schema, ["file_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return every line with its validation result, plus a ``u, v`` row for each new edge."""
        lines_df = validate_lines(stream_df)
        edges_df = undirected(lines_df.select("file_id", "src", "dst")).dropDuplicates()
        return lines_df.unionByName(edges_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.edges.upsert(batch_df.where("u IS NOT NULL"), batch_id)
        self.quarantine.upsert(batch_df.where("reason IS NOT NULL"), batch_id)
        increments = batch_df.selectExpr(
            "file_id",
            "int(u IS NULL) AS n_lines",
            "int(reason IS NOT NULL) AS n_bad",
            "int(src = dst) AS n_loops",
            "int(u IS NOT NULL) AS n_edges",
        )
        self.counts.add(increments, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
