"""Expected job outputs for the edge-case tables, computed in plain Python. Each function is named after its job."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations

from tests import brute
from tests.tables import BAD_LINES, EDGE_CASE_TABLES
from wedgework import Draw

EDGES = brute.simple(EDGE_CASE_TABLES["graph_edges"])
AROUND = brute.neighbors(EDGES)
TRIANGLES = brute.triangles(EDGES)
SUPPORTS = brute.edge_supports(EDGES)


def ordered_wedge_counts():
    for v, neighbors in AROUND.items():
        lower, higher = [u for u in neighbors if u < v], [w for w in neighbors if w > v]
        is_closed = [(u, w) in EDGES for u in lower for w in higher]
        yield v, len(lower), len(higher), len(is_closed), sum(is_closed)


def directed_triangle_census():
    # Each pattern is identified by the sorted out-degrees and in-degrees of its vertices, counting only one-way arcs.
    patterns = {
        ((1, 1, 1), (1, 1, 1)): "cycle",
        ((0, 1, 2), (0, 1, 2)): "transitive",
        ((0, 0, 2), (0, 1, 1)): "mutual_in",
        ((0, 1, 1), (0, 0, 2)): "mutual_out",
        ((0, 1, 1), (0, 1, 1)): "mutual_chain",
        ((0, 0, 1), (0, 0, 1)): "two_mutual",
        ((0, 0, 0), (0, 0, 0)): "all_mutual",
    }
    arcs = {record[:2] for record in EDGE_CASE_TABLES["graph_edges"]}
    counts = dict.fromkeys(patterns.values(), 0)
    for triangle in TRIANGLES:
        one_way = [
            (x, y)
            for x in triangle
            for y in triangle
            if (x, y) in arcs and (y, x) not in arcs
        ]
        degrees = (
            tuple(sorted(sum(arc[endpoint] == x for arc in one_way) for x in triangle))
            for endpoint in (0, 1)
        )
        counts[patterns[tuple(degrees)]] += 1
    return counts.items()


def four_clique_counts():
    cliques = {
        frozenset((u, v, w, x))
        for u, v, w in TRIANGLES
        for x in AROUND[u] & AROUND[v] & AROUND[w]
    }
    return Counter(x for clique in cliques for x in clique).items()


def four_cycle_counts():
    for file_id in {row[0] for row in EDGE_CASE_TABLES["edge_lines"]}:
        lines = [
            text.split(",")
            for line_file_id, _, text in EDGE_CASE_TABLES["edge_lines"]
            if line_file_id == file_id and text not in BAD_LINES
        ]
        edges = brute.simple(
            tuple(map(int, fields)) for fields in lines if len(fields) == 2
        )
        cycles_per_diagonal = (
            math.comb(len(xs & ys), 2)
            for xs, ys in combinations(brute.neighbors(edges).values(), 2)
        )
        yield file_id, len(edges), sum(cycles_per_diagonal) // 2


def ego_network_cuts():
    for x, neighbors in AROUND.items():
        ego = neighbors | {x}
        endpoints_inside = Counter((u in ego) + (v in ego) for u, v in EDGES)
        min_volume = min(
            sum(len(AROUND[y]) for y in side) for side in (ego, AROUND.keys() - ego)
        )
        yield x, len(ego), endpoints_inside[2], endpoints_inside[1], endpoints_inside[
            1
        ] / min_volume


def hub_removal_impact():
    edges = EDGES
    for rank, hub in enumerate(
        sorted(AROUND, key=lambda x: (-len(AROUND[x]), x))[:20], 1
    ):
        n_before, edges = len(brute.triangles(edges)), {
            edge for edge in edges if hub not in edge
        }
        n_after = len(brute.triangles(edges))
        yield rank, hub, len(AROUND[hub]), len(edges), n_after, n_before - n_after


def heaviest_triangles():
    multiplicity = Counter(
        edge
        for record in EDGE_CASE_TABLES["graph_edges"]
        for edge in brute.simple([record])
    )
    weights = {
        triangle: [multiplicity[edge] for edge in combinations(triangle, 2)]
        for triangle in TRIANGLES
    }
    ranked = sorted(
        weights,
        key=lambda triangle: (
            -min(weights[triangle]),
            -sum(weights[triangle]),
            triangle,
        ),
    )
    return [
        (rank, *t, min(weights[t]), sum(weights[t]))
        for rank, t in enumerate(ranked[:100], 1)
    ]


def circle_cohesion():
    circles = defaultdict(set)
    for circle, member in EDGE_CASE_TABLES["circle_members"]:
        circles[circle] |= {member} - {None}
    for circle, members in circles.items():
        edges = [edge for edge in EDGES if members.issuperset(edge)]
        participation_ratio = (
            len(brute.vertex_triangle_counts(edges)) / len(members) if members else None
        )
        yield circle, len(members), len(edges), len(
            brute.triangles(edges)
        ), participation_ratio


def daily_triangle_history():
    for day in {
        time.date()
        for time, *_ in brute.parse_valid_changes(EDGE_CASE_TABLES["edge_changes"])
    }:
        edges = brute.apply_changes(
            EDGES,
            [
                row
                for row in EDGE_CASE_TABLES["edge_changes"]
                if row[4] and row[4].date() <= day
            ],
        )
        yield day, len(edges), len(brute.triangles(edges))


def triangle_closure_times():
    first_added_at = {
        edge: time
        for time, _, edge, kind in reversed(
            brute.parse_valid_changes(EDGE_CASE_TABLES["edge_changes"])
        )
        if kind == "add"
    }
    times = (
        sorted(first_added_at[edge] for edge in combinations(triangle, 2))
        for triangle in brute.triangles(first_added_at)
    )
    delay_counts = Counter(
        ((second - first).days, (third - second).days) for first, second, third in times
    )
    return [(*days, n) for days, n in delay_counts.items()]


def structural_clusters():
    def similarity(x, y):
        x_neighborhood = AROUND[x] | {x}
        y_neighborhood = AROUND[y] | {y}
        return len(x_neighborhood & y_neighborhood) / math.sqrt(
            len(x_neighborhood) * len(y_neighborhood)
        )

    similar = {
        x: {y for y in neighbors if similarity(x, y) >= 0.5}
        for x, neighbors in AROUND.items()
    }
    cores = {x for x in similar if len(similar[x]) >= 3}
    cluster = brute.components(
        [(x, y) for x in cores for y in similar[x] & cores | {x}]
    )
    borders = {
        x: min(cluster[y] for y in similar[x] & cores)
        for x in similar.keys() - cores
        if similar[x] & cores
    }
    cluster |= borders
    for x, neighbors in AROUND.items():
        unclustered_role = (
            "bridge"
            if len({cluster[y] for y in neighbors if y in cluster}) > 1
            else "outlier"
        )
        yield x, (
            "core" if x in cores else "border" if x in borders else unclustered_role
        ), cluster.get(x)


def triangle_weighted_rank():
    arcs = {arc: n for edge, n in SUPPORTS.items() if n for arc in (edge, edge[::-1])}
    strength = {x: 2 * n for x, n in brute.vertex_triangle_counts(EDGES).items()}
    scores = dict.fromkeys(strength, 1 / len(strength))
    for _ in range(20):
        previous = scores
        scores = dict.fromkeys(strength, 0.15 / len(strength))
        for (x, y), weight in arcs.items():
            scores[y] += 0.85 * previous[x] * weight / strength[x]
    return scores.items()


def trials_until_stable():
    estimates = []
    for n, draw in enumerate(
        sorted(map(Draw._make, EDGE_CASE_TABLES["hash_draws"])), 1
    ):
        estimates.append(brute.color_estimate(EDGES, 4, draw))
        mean = statistics.fmean(estimates)
        std_error = statistics.stdev(estimates) / math.sqrt(n) if n > 1 else None
        is_stable = n >= 3 and mean > 0 and std_error <= mean / 100
        yield draw.trial, estimates[-1], mean, std_error, is_stable
        if is_stable:
            return


def estimator_error_forecast():
    n = len(TRIANGLES)
    n_edge_sharing_pairs = sum(
        len({*t1, *t2}) == 4 for t1, t2 in combinations(TRIANGLES, 2)
    )
    for c in (1, 2, 4, 8, 16, 32, 64):
        partition_var = n * (c * c - 1)
        color_var = n * (c * c - 1) + 2 * n_edge_sharing_pairs * (c - 1)
        yield c, n, n_edge_sharing_pairs, math.sqrt(partition_var), math.sqrt(
            color_var
        ), max(1, math.ceil(10_000 * color_var / n**2))
