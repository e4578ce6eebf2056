"""Common table expressions shared by the jobs' DuckDB reference queries.

The queries use plain joins and recursion, so they validate the jobs with an independent implementation.
"""

from __future__ import annotations


def color_sql(
    vertex_col: str,
    n_colors: int | str,
    a: int | str = "a",
    b: int | str = "b",
    prime: int = 8191,
) -> str:
    """Build the SQL expression that hashes a vertex to a colour, using 128-bit arithmetic."""
    return f"((({a} * {vertex_col}::HUGEINT + {b}) % {prime} + {prime}) % {prime} % {n_colors})::BIGINT"


def same_color_sql(vertex_cols: str, *color_args: int | str) -> str:
    """Build a predicate that checks whether the single-letter columns in ``vertex_cols`` have the same colour."""
    return " AND ".join(
        f"{color_sql(vertex_cols[0], *color_args)} = {color_sql(c, *color_args)}"
        for c in vertex_cols[1:]
    )


def triangles_sql(edge_table: str, group_key: str) -> str:
    """Build a query listing each group's triangles as ``group_key, u, v, w``, given distinct ``u < v`` edges."""
    return f"""SELECT x.{group_key}, x.u, x.v, y.v AS w
    FROM {edge_table} x
    JOIN {edge_table} y ON y.{group_key} = x.{group_key} AND y.u = x.v
    JOIN {edge_table} z ON z.{group_key} = x.{group_key} AND z.u = x.u AND z.v = y.v"""


# Hash coefficients (a, b) for the first five trials with the default seed.
FIRST_DRAW = (4280, 5144)
DRAWS_CTE = """draws(trial, a, b) AS (
    VALUES (0::BIGINT, 4280, 5144), (1, 962, 232), (2, 2872, 7796), (3, 5861, 7170), (4, 5293, 1964)
)"""

EDGES_CTE = """edges AS MATERIALIZED (
    SELECT least(src, dst) AS u, greatest(src, dst) AS v, count(*) AS copies
    FROM graph_edges WHERE src <> dst GROUP BY ALL
),
arcs AS MATERIALIZED (SELECT u AS x, v AS y FROM edges UNION ALL SELECT v, u FROM edges),
degrees AS MATERIALIZED (SELECT x AS vertex_id, count(*) AS degree FROM arcs GROUP BY x)"""

TRIANGLES_CTE = f"""{EDGES_CTE},
upward AS MATERIALIZED (
    SELECT x, y FROM arcs JOIN degrees p ON p.vertex_id = x JOIN degrees q ON q.vertex_id = y
    WHERE (p.degree, x) < (q.degree, y)
),
paths AS MATERIALIZED (SELECT p.x, p.y, q.y AS z FROM upward p JOIN upward q ON q.x = p.y),
triangles AS MATERIALIZED (
    SELECT least(p.x, p.y, p.z) AS u, list_sort([p.x, p.y, p.z])[2] AS v, greatest(p.x, p.y, p.z) AS w
    FROM paths p JOIN upward q ON q.x = p.x AND q.y = p.z
)"""

VERTICES_CTE = f"""{TRIANGLES_CTE},
corners AS (SELECT vertex_id, count(*) AS n FROM (SELECT unnest([u, v, w]) AS vertex_id FROM triangles) GROUP BY ALL),
vertices AS MATERIALIZED (
    SELECT vertex_id, degree, coalesce(n, 0) AS triangles,
           if(degree = 1, 0, coalesce(n, 0) / (degree * (degree - 1) / 2))::DOUBLE AS clustering
    FROM degrees LEFT JOIN corners USING (vertex_id)
)"""

SUPPORTS_CTE = f"""{TRIANGLES_CTE},
sides AS (SELECT unnest([u, u, v]) AS x, unnest([v, w, w]) AS y FROM triangles),
supports AS MATERIALIZED (
    SELECT u, v, count(x) AS support FROM edges LEFT JOIN sides ON x = u AND y = v GROUP BY ALL
)"""
