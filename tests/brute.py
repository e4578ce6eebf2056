"""Brute-force reference implementations of the graph algorithms, used to validate the Spark versions."""

import struct
from collections import Counter, defaultdict
from itertools import combinations

import xxhash


def simple(records):
    return {
        (min(a, b), max(a, b)) for a, b, *_ in records if None not in (a, b) and a != b
    }


def parse_valid_changes(changes):
    """Return the valid changes as ``(changed_at, change_id, edge, kind)`` tuples in chronological order."""
    valid_rows = (row for row in changes if row[3] in ("add", "remove") and row[4])
    return sorted(
        (time, change_id, edge, kind)
        for change_id, *endpoints, kind, time, _ in valid_rows
        for edge in simple([endpoints])
    )


def apply_changes(edges, changes):
    latest_op = {edge: kind for _, _, edge, kind in parse_valid_changes(changes)}
    return {edge for edge in [*edges, *latest_op] if latest_op.get(edge) != "remove"}


def neighbors(edges):
    adjacency = defaultdict(set)
    for x, y in [*edges, *((v, u) for u, v in edges)]:
        adjacency[x].add(y)
    return dict(adjacency)


def triangles(edges):
    adjacency = neighbors(edges)
    return {
        tuple(sorted((u, v, w))) for u, v in edges for w in adjacency[u] & adjacency[v]
    }


def edge_supports(edges):
    adjacency = neighbors(edges)
    return {(u, v): len(adjacency[u] & adjacency[v]) for u, v in edges}


def vertex_triangle_counts(edges):
    return Counter(x for triangle in triangles(edges) for x in triangle)


def local_clustering(edges):
    triangle_counts = vertex_triangle_counts(edges)
    return {
        x: triangle_counts[x] / max(1, len(ys) * (len(ys) - 1) / 2)
        for x, ys in neighbors(edges).items()
    }


def color(x, n_colors, draw, prime=8191):
    return (draw.hash_a * x + draw.hash_b) % prime % n_colors


def color_estimate(edges, n_colors, draw, prime=8191):
    monochromatic_edges = [
        (u, v)
        for u, v in edges
        if color(u, n_colors, draw, prime) == color(v, n_colors, draw, prime)
    ]
    return n_colors**2 * len(triangles(monochromatic_edges))


def bucket(edge, n_buckets, seed=42, trial=0):
    """Return the edge's hash bucket. Like Spark's ``xxhash64``, seed each hash with the previous one, starting at 42."""
    state = 42
    for value in (seed, trial, *edge):
        state = xxhash.xxh64_intdigest(struct.pack("<q", value), seed=state)
    return struct.unpack("<q", struct.pack("<Q", state))[0] % n_buckets


def partition_estimate(edges, n_parts, seed=42, trial=0):
    partitions = defaultdict(list)
    for edge in edges:
        partitions[bucket(edge, n_parts, seed, trial)].append(edge)
    return n_parts**2 * sum(
        len(triangles(partition)) for partition in partitions.values()
    )


def components(edges):
    adjacency, component_ids = neighbors(edges), {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (x := stack.pop()) not in component_ids:
                component_ids[x] = start
                stack.extend(adjacency[x])
    return component_ids


def core_numbers(edges):
    adjacency, coreness, k = neighbors(edges), {}, 0
    while adjacency:
        x = min(adjacency, key=lambda y: len(adjacency[y]))
        coreness[x] = k = max(k, len(adjacency[x]))
        for y in adjacency.pop(x):
            adjacency[y].discard(x)
    return coreness


def truss(edges, k):
    support = edge_supports(edges)
    while any(n < k - 2 for n in support.values()):
        support = edge_supports([edge for edge, n in support.items() if n >= k - 2])
    return support


def truss_numbers(edges):
    trussness, k = {}, 2
    while edges := list(truss(edges, k)):
        trussness.update(dict.fromkeys(edges, k))
        k += 1
    return trussness


def unlinked_pair_counts(edges, min_common):
    common_neighbor_counts = Counter(
        pair for ys in neighbors(edges).values() for pair in combinations(sorted(ys), 2)
    )
    edge_set = set(edges)
    return {
        pair: n
        for pair, n in common_neighbor_counts.items()
        if n >= min_common and pair not in edge_set
    }


def modularity(weights, community):
    total = 2 * sum(weights.values())
    volume = Counter()
    internal_weight = 0
    for (u, v), weight in weights.items():
        volume[community[u]] += weight
        volume[community[v]] += weight
        internal_weight += 2 * weight * (community[u] == community[v])
    return internal_weight / total - sum(
        (size / total) ** 2 for size in volume.values()
    )


def auc(predictions):
    """Return the ROC AUC of ``(score, label)`` rows: the fraction of (positive, negative) pairs ranked correctly."""
    positives, negatives = (
        [score for score, label in predictions if label == target]
        for target in (True, False)
    )
    return (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )


def louvain(weights):
    """Run the sequential Louvain method: move one vertex at a time, aggregate the communities, and repeat."""
    total = 2 * sum(weights.values())
    adjacency = defaultdict(Counter)
    strength = Counter()
    for (u, v), weight in weights.items():
        for x, y in ((u, v), (v, u)):
            strength[x] += weight
            adjacency[x][y] += weight * (x != y)
    community = {x: x for x in adjacency}
    volume = Counter(strength)
    moved = True
    while moved:
        moved = False
        for x in sorted(adjacency):
            volume[community[x]] -= strength[x]
            weight_to_community = Counter({community[x]: 0})
            for y, weight in adjacency[x].items():
                weight_to_community[community[y]] += weight
            best = max(
                weight_to_community,
                key=lambda c: weight_to_community[c] * total - strength[x] * volume[c],
            )
            moved, community[x] = moved or best != community[x], best
            volume[best] += strength[x]
    if len(set(community.values())) == len(community):
        return community
    aggregated_weights = Counter()
    for (u, v), weight in weights.items():
        aggregated_weights[community[u], community[v]] += weight
    parent_community = louvain(aggregated_weights)
    return {x: parent_community[c] for x, c in community.items()}
