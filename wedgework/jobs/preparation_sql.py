"""DuckDB reference queries for the jobs in ``preparation``."""

from wedgework.jobs.inputs_sql import EDGES_CTE, FIRST_DRAW, color_sql, same_color_sql

EDGE_TABLE_PROFILE = f"""WITH {EDGES_CTE}
SELECT count(*) AS n_records,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS n_null,
       count(*) FILTER (src = dst) AS n_loops,
       (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM edges) AS n_repeats,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM (
           SELECT src, dst FROM graph_edges WHERE src < dst INTERSECT SELECT dst, src FROM graph_edges
       )) AS n_mutual,
       (SELECT count(*) FROM degrees) AS n_vertices,
       (SELECT coalesce(max(degree), 0) FROM degrees) AS max_degree
FROM graph_edges"""

SIMPLE_EDGES = f"WITH {EDGES_CTE} SELECT u, v, copies FROM edges"

NEIGHBOR_SETS = f"""WITH {EDGES_CTE},
placed AS (SELECT x AS vertex_id, y, (row_number() OVER (PARTITION BY x ORDER BY y) - 1) // 1000 AS block_no FROM arcs)
SELECT vertex_id, block_no, degree, list(y ORDER BY y) AS neighbors
FROM placed JOIN degrees USING (vertex_id) GROUP BY ALL"""

EXPORT_DENSE_EDGE_LIST = f"""WITH {EDGES_CTE},
numbers AS (SELECT vertex_id, row_number() OVER (ORDER BY vertex_id) - 1 AS n FROM degrees)
SELECT p.n AS u, q.n AS v, p.n || ',' || q.n AS line_text
FROM edges e JOIN numbers p ON p.vertex_id = e.u JOIN numbers q ON q.vertex_id = e.v"""

VERTEX_COLORS = f"""
SELECT x AS vertex_id, {color_sql("x", 4, *FIRST_DRAW)} AS color
FROM (SELECT src AS x FROM graph_edges UNION SELECT dst FROM graph_edges) WHERE x IS NOT NULL"""

COLOR_SUBGRAPHS = f"""WITH {EDGES_CTE}
SELECT u, v, {color_sql("u", 4, *FIRST_DRAW)} AS color FROM edges WHERE {same_color_sql("uv", 4, *FIRST_DRAW)}"""
