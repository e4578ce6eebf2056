"""The steps that run inside tasks, on many random graphs."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute
from tests.compare import to_sorted_rows
from wedgework.operators.task_kernels import link_roots, refine_band_levels

vertex_ids = st.integers(-6, 6)
graphs = (
    st.lists(st.tuples(vertex_ids, vertex_ids), min_size=5, max_size=90)
    .map(brute.simple)
    .filter(len)
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def compute_single_band_levels(groups):
    members = {f"member_{i}": column for i, column in enumerate(zip(*groups))}
    n = len(groups)
    settled = refine_band_levels(
        pa.table({"band": [0] * n, **members, "cap": [n] * n, "weight": [1] * n})
    )
    return {item: level for item, level, *_ in to_sorted_rows(settled)}


@HYPOTHESIS_SETTINGS
@given(graphs)
def test_one_band_of_edges_settles_at_the_core_numbers(edges):
    assert compute_single_band_levels(edges) == brute.core_numbers(edges)


@HYPOTHESIS_SETTINGS
@given(graphs.map(lambda edges: sorted(edges | {(0, 1), (0, 2), (1, 2)})))
def test_one_band_of_triangles_settles_at_the_truss_numbers(edges):
    sides = [
        tuple(map(edges.index, [(u, v), (u, w), (v, w)]))
        for u, v, w in brute.triangles(edges)
    ]
    levels = compute_single_band_levels(sides)
    assert {
        edge: levels.get(i, 0) + 2 for i, edge in enumerate(edges)
    } == brute.truss_numbers(edges)


@HYPOTHESIS_SETTINGS
@given(graphs)
def test_links_lead_to_the_smallest_id(edges):
    assert dict(
        to_sorted_rows(link_roots(pa.table(list(zip(*edges)), ["u", "v"])))
    ) == brute.components(edges)
