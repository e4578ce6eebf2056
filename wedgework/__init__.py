"""Triangle counting and estimation for very large graphs, on Spark DataFrames."""

from wedgework.functions.coloring import Draw, seeded_draws
from wedgework.functions.parsing import LineFormat
from wedgework.operators.clustering import triangles_per_edge, triangles_per_vertex
from wedgework.operators.estimators import (
    color_trials,
    partition_trials,
    summarize_trials,
)
from wedgework.operators.graph import Graph, undirected
from wedgework.session import build_session
from wedgework.sources.edge_lists import EdgeFiles, read_edge_list

__all__ = [
    "Draw",
    "EdgeFiles",
    "Graph",
    "LineFormat",
    "build_session",
    "color_trials",
    "partition_trials",
    "read_edge_list",
    "seeded_draws",
    "summarize_trials",
    "triangles_per_edge",
    "triangles_per_vertex",
    "undirected",
]
