"""Small synthetic input tables covering known edge cases."""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from wedgework.sources.tables import SCHEMAS

LOWEST, HIGHEST = -(2**63), 2**63 - 1
HUB = 500
MONDAY = datetime(2024, 3, 4, tzinfo=UTC)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Deliberately malformed lines, mapped to their expected rejection reasons.
BAD_LINES = {
    "": "blank",
    " \t ": "blank",
    "8": "too_few_fields",
    "1;2": "too_few_fields",
    "\N{NO-BREAK SPACE}": "too_few_fields",
    "5,6,7": "too_many_fields",
    "1,2,": "too_many_fields",
    "5,,6": "too_many_fields",
    ",": "not_integer",
    "src,dst": "not_integer",
    "1.0,2": "not_integer",
    "1_0,2": "not_integer",
    "1e3,2": "not_integer",
    "+-1,2": "not_integer",
    "- 1,2": "not_integer",
    '"1","2"': "not_integer",
    "1,2\N{LINE SEPARATOR}": "not_integer",
    "1,2\x85": "not_integer",
    "1,2\x0c": "not_integer",
    "\N{ARABIC-INDIC DIGIT THREE},2": "not_integer",
    "\N{ZERO WIDTH NO-BREAK SPACE}1,2": "not_integer",
    "99999999999999999999,x": "not_integer",
    f"{HIGHEST + 1},1": "out_of_range",
    f"1,{LOWEST - 1}": "out_of_range",
}


def arrow_table(schema, rows):
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(fields)
        }
    )


def frame(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, list(rows)))


def make_edges_df(spark, edges):
    return frame(spark, "u bigint, v bigint", sorted(edges))


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_edges(vertices, density, seed):
    rng = random.Random(seed)
    return [pair for pair in combinations(vertices, 2) if rng.random() < density]


def wheel_edges(n, hub=0):
    rim = range(hub + 1, hub + n + 1)
    return [(hub, x) for x in rim] + [*pairwise(rim), (rim[0], rim[-1])]


def _make_graph_edges(chance):
    edges = [
        *random_edges(range(-12, 18), 0.45, seed=1),
        *random_edges(range(15, 60), 0.15, seed=2),
        *combinations([LOWEST, -7, 0, 8191, 16382, 2**53 + 1, HIGHEST], 2),
        *pairwise([59, *range(100, 130)]),
        *((HUB, x) for x in [*range(-12, 40), *range(300, 700)]),
        *((501, x) for x in [*range(0, 30), *range(300, 600)]),
        *combinations(range(2000, 2005), 2),
        *pairwise([3000, 3001, 3002, 3003, 3000]),
    ]
    records = [
        edge[:: chance.choice([1, -1])]
        for edge in edges
        for _ in range(chance.choice([1, 1, 1, 2, 3]))
    ]
    records += [(1, 2)] * 600 + [
        (4, 4),
        (9000, 9000),
        (None, 9001),
        (9002, None),
        (None, None),
    ]
    chance.shuffle(records)
    return [
        (*record, chance.choice([0, 0, 0, 0, 1, 1, 1, 3, 7, 9, -1]))
        for record in records
    ]


def _make_edge_lines(chance):
    def format_vertex_id(x):
        return chance.choice([f"{x}", f" {x}\t", f"{x:+}", f"{x:030}"])

    dense_edges = [
        *random_edges(range(-10, 25), 0.6, seed=3),
        (5, 5),
        (2, 1),
        (1, 2),
        (1, 2),
    ]
    dense_edges += combinations([LOWEST, HIGHEST, 1, 8192, 16383, 77], 2)
    files = {
        1: [f"{format_vertex_id(u)},{format_vertex_id(v)}" for u, v in dense_edges],
        2: [f'{u},{v},0.5,"a, note"' for u, v in random_edges(range(30), 0.7, seed=4)]
        + ["1,2,"],
        3: [*BAD_LINES, *(f"{u},{v}" for u, v in combinations(range(5), 2))],
        5: ["7,7"],
        6: [f"{u},{v}" for u, v in wheel_edges(400)],
        7: ["\N{ZERO WIDTH NO-BREAK SPACE}1,2"],
        8: [""],
        99: ["1,2", "2,3", "3,1"],
    }
    rows = [
        (file_id, i + 1, line)
        for file_id, lines in files.items()
        for i, line in enumerate(lines)
    ]
    chance.shuffle(rows)
    return rows


def _make_edge_changes(chance):
    endpoints = [*range(-4, 14), HUB, HUB, 7777, LOWEST, HIGHEST, None]
    rows = []
    for change_id in chance.sample(range(-50, 5000), 700):
        base_time = MONDAY + timedelta(minutes=30 * chance.randrange(280))
        delay = timedelta(seconds=chance.choice([-5, 1, 1, 3600, 3601, 400_000]))
        change_type = chance.choice(
            ["add"] * 14 + ["remove"] * 5 + ["ADD", "remove ", "", None]
        )
        event_time = chance.choice(
            [base_time] * 30
            + [None, MONDAY, datetime(1969, 12, 31, 23, 30, tzinfo=UTC)]
        )
        rows.append(
            (
                change_id,
                chance.choice(endpoints),
                chance.choice(endpoints),
                change_type,
                event_time,
                base_time + delay,
            )
        )
    return rows + chance.sample(rows, 60)


def _make_edge_case_tables():
    rng = random.Random(7)
    ids = [*range(-12, 60), HUB, HUB, 501, 350, 8888, LOWEST, HIGHEST, None]
    paths = [
        "a/b/friends.txt",
        "D:\\x y\\notes.csv",
        "broken.txt",
        "c/empty.txt",
        "d\\e/friends.txt",
        "roué.txt",
    ]
    paths += ["marked.txt", "ends/in/slash/"]
    requests = [
        (paths[0], c, r)
        for c, r in [
            (1, 1),
            (2, 4),
            (2, 4),
            (3, 6),
            (8191, 1),
            (8192, 1),
            (0, 0),
            (2, 7),
        ]
    ]
    requests += [
        (path, 2, 2) for path in [*paths, paths[0].upper(), f"{paths[0]} ", None]
    ]
    requests += [
        (paths[0], None, 1),
        (paths[0], 2, None),
        (paths[0], 2, LOWEST),
        (paths[0], HIGHEST, HIGHEST),
    ]
    return {
        "graph_edges": _make_graph_edges(rng),
        "edge_files": list(enumerate(paths, start=1)),
        "edge_lines": _make_edge_lines(rng),
        "edge_changes": _make_edge_changes(rng),
        "circle_members": [(rng.randrange(6), rng.choice(ids)) for _ in range(200)]
        + [(10, x) for x in range(-12, 600)]
        + [(circle, HUB) for circle in range(100, 200)]
        + [(11, None), (12, 8888)],
        "candidate_pairs": [
            (i, rng.choice(ids), rng.choice(ids), rng.choice([True, False, None]))
            for i in range(-20, 300)
        ]
        + [(i, HUB, 501, True) for i in range(300, 400)],
        "vertex_labels": [
            (x, rng.choice([True, False, False, None]))
            for x in [*range(-12, 130), 8888]
        ],
        "hash_draws": [
            (40, 1, 0),
            (-3, 8190, 8190),
            (7, 962, 232),
            (8, 962, 232),
            (9, 4125, 5730),
            (11, 522, 3111),
        ],
        "run_requests": [(i, *request) for i, request in enumerate(requests)],
        "lineitem": [
            (rng.randrange(40), rng.choice([1, 2, 3, 4, None]), rng.choice(ids))
            for _ in range(300)
        ],
    }


EDGE_CASE_TABLES = _make_edge_case_tables()
