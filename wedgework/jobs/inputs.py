"""Input readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators.graph import Graph, undirected
from wedgework.sources.tables import read_table


def read_edge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records of ``graph_edges`` as pairs with ``u < v``, without deduplicating."""
    return undirected(read_table(spark, data_dir, "graph_edges").select("src", "dst"))


def load_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load ``graph_edges`` as a simple undirected graph."""
    return Graph(read_edge_pairs(spark, data_dir))
