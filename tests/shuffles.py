"""Helpers for measuring Spark shuffle writes and generating a benchmark graph."""

from contextlib import contextmanager
from itertools import combinations
from random import Random
from types import SimpleNamespace

from tests import brute


@contextmanager
def shuffled(spark):
    """Yield a metrics object whose ``n_bytes`` is set on exit to the shuffle bytes written in the block."""
    jvm_context = spark._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics = SimpleNamespace()
    initial_bytes = get_total_shuffle_bytes()
    yield metrics
    metrics.n_bytes = get_total_shuffle_bytes() - initial_bytes


def linked_cliques(n_cliques, clique_size):
    """Return cliques with random vertex IDs, and the edges. Triangles link consecutive cliques; vertex 0 is a hub."""
    ids = Random(3).sample(range(1, 10**9), n_cliques * clique_size)
    cliques = [
        ids[start : start + clique_size] for start in range(0, len(ids), clique_size)
    ]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [
        (cliques[i - 1][-1], x) for i, clique in enumerate(cliques) for x in clique[:2]
    ]
    return cliques, brute.simple(
        edges + [(0, x) for clique in cliques for x in clique[2:4]]
    )
