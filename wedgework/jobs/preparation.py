"""Jobs that profile, clean and partition the ``graph_edges`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.functions.coloring import color, seeded_draws
from wedgework.functions.hashing import DEFAULT_SEED, edge_bucket
from wedgework.functions.parsing import parse_edge_endpoints
from wedgework.jobs.inputs import read_edge_pairs
from wedgework.operators import edges
from wedgework.operators.estimators import color_subgraph_edges
from wedgework.operators.graph import symmetrize_edges
from wedgework.plans.checkpoints import store
from wedgework.sources.edge_lists import read_lines
from wedgework.sources.folders import as_pattern, new_folder
from wedgework.sources.tables import read_table, write_table


def edge_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the edge table: record count, null endpoints, self-loops, duplicates and graph size.

    Returns one row, in which ``n_null``, ``n_loops``, ``n_repeats`` and ``n_edges`` sum to ``n_records``.
    ``n_mutual`` counts the edges recorded in both directions.
    """
    return edges.profile_records(read_table(spark, data_dir, "graph_edges"))


def approx_graph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vertex and edge counts of each shard and of the whole table in a single scan.

    Intended for sizing a run before the data is cleaned. ``scope`` is the shard number or ``all``.
    """
    return edges.sketch_sizes(read_table(spark, data_dir, "graph_edges"), "shard")


def simple_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated undirected edges, each with its source record count.

    Returns ``u, v, copies`` with ``u < v``. Self-loops and records with a null endpoint are dropped.
    """
    deduplicated_edges = edges.merge_copies(read_table(spark, data_dir, "graph_edges"))
    return write_table(
        deduplicated_edges, output_dir or new_folder(spark, "simple-edges")
    )


def neighbor_sets(
    spark: SparkSession, data_dir: str, block_size: int = 1_000
) -> DataFrame:
    """Build sorted adjacency lists, split into blocks to bound the row size for high-degree vertices.

    Returns ``vertex_id, block_no, degree, neighbors``. Only a vertex's last block can be smaller than ``block_size``.
    """
    distinct_edges = store(read_edge_pairs(spark, data_dir).distinct()).frame
    return edges.neighbor_blocks(symmetrize_edges(distinct_edges), block_size)


def export_dense_edge_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a text edge list with dense zero-based ids to ``lines``, and the id mapping to ``numbers``.

    Dense ids preserve the order of the original ids. Returns ``u, v, line_text`` read back from the export.
    """
    folder = output_dir or new_folder(spark, "dense-export")
    distinct_edges = store(read_edge_pairs(spark, data_dir).distinct()).frame
    id_mapping = store(edges.dense_numbers(distinct_edges))
    write_table(id_mapping.frame, f"{folder}/numbers")
    edges.renumber(distinct_edges, id_mapping).selectExpr(
        "concat(u, ',', v)"
    ).write.text(f"{folder}/lines")
    lines = read_lines(spark, as_pattern(f"{folder}/lines"))
    return lines.select(*parse_edge_endpoints("line_text"), "line_text").toDF(
        "u", "v", "line_text"
    )


def vertex_colors(
    spark: SparkSession, data_dir: str, n_colors: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each vertex id its colour in the first trial for ``seed``.

    Returns ``vertex_id, color``, including ids that appear only in invalid records.
    """
    vertex_ids = edges.mentioned_ids(read_table(spark, data_dir, "graph_edges"))
    return vertex_ids.withColumn(
        "color", color("vertex_id", n_colors, seeded_draws(1, seed)[0])
    )


def color_subgraphs(
    spark: SparkSession,
    data_dir: str,
    n_colors: int = 4,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the edges whose endpoints have the same colour, partitioned by colour.

    Returns ``u, v, color``. The colouring estimator counts triangles in this sample.
    """
    monochromatic_edges = color_subgraph_edges(
        read_edge_pairs(spark, data_dir), n_colors, seeded_draws(1, seed)[0]
    )
    return write_table(
        monochromatic_edges.distinct(),
        output_dir or new_folder(spark, "color-subgraphs"),
        "color",
    )


def random_edge_buckets(
    spark: SparkSession,
    data_dir: str,
    n_buckets: int = 4,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each edge to a bucket with a seeded hash and write the result partitioned by bucket.

    Returns ``u, v, bucket``. The random-partition estimator counts triangles within these buckets.
    """
    bucketed_edges = (
        read_edge_pairs(spark, data_dir)
        .distinct()
        .withColumn("bucket", edge_bucket(n_buckets, seed))
    )
    return write_table(
        bucketed_edges, output_dir or new_folder(spark, "edge-buckets"), "bucket"
    )


def balanced_edge_split(
    spark: SparkSession, data_dir: str, n_parts: int = 4, output_dir: str | None = None
) -> DataFrame:
    """Write all raw records to equal-sized partitions, with one directory per partition.

    Returns ``src, dst, part_no``. Partition assignment is independent of a record's endpoints.
    """
    partitioned_records = edges.deal_rows(
        read_table(spark, data_dir, "graph_edges").select("src", "dst"), n_parts
    )
    return write_table(
        partitioned_records,
        output_dir or new_folder(spark, "balanced-split"),
        "part_no",
    )
