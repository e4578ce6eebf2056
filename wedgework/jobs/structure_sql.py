"""DuckDB reference queries for the jobs in ``structure`` that can be expressed with recursive CTEs."""

from wedgework.jobs.inputs_sql import SUPPORTS_CTE, VERTICES_CTE


def _build_component_labels_cte(vertex_table: str, edge_table: str) -> str:
    """Build the ``labels(x, label)`` CTE, which maps each vertex to the smallest id in its connected component.

    ``edge_table`` must contain both directions of every edge.
    """
    return f"""spreading(x, label, moved, step) AS (
    SELECT x, x, true, 0 FROM {vertex_table}
    UNION ALL
    SELECT l.x, min(s.label), min(s.label) < min(s.label) FILTER (l.x = l.y), max(step) + 1
    FROM (SELECT x, y FROM {edge_table} UNION ALL SELECT x, x FROM {vertex_table}) l
    JOIN (FROM spreading QUALIFY bool_or(moved) OVER ()) s ON s.x = l.y GROUP BY l.x
),
labels AS MATERIALIZED (SELECT x, min(label) AS label FROM spreading GROUP BY x)"""


COMPONENT_TRIANGLES = f"""WITH RECURSIVE {VERTICES_CTE},
nodes AS (SELECT vertex_id AS x FROM degrees), {_build_component_labels_cte("nodes", "arcs")}
SELECT label AS component_id, count(*) AS n_vertices, (sum(degree) // 2)::BIGINT AS n_edges,
       (sum(triangles) // 3)::BIGINT AS triangles
FROM vertices JOIN labels ON x = vertex_id GROUP BY label"""

STRUCTURAL_CLUSTERS = f"""WITH RECURSIVE {SUPPORTS_CTE},
strong AS MATERIALIZED (
    SELECT unnest([u, v]) AS x, unnest([v, u]) AS y
    FROM supports JOIN degrees p ON p.vertex_id = u JOIN degrees q ON q.vertex_id = v
    WHERE 4 * (support + 2) * (support + 2) >= (p.degree + 1) * (q.degree + 1)
),
cores AS MATERIALIZED (SELECT x FROM strong GROUP BY x HAVING count(*) >= 3),
chains AS MATERIALIZED (FROM strong WHERE x IN (FROM cores) AND y IN (FROM cores)),
{_build_component_labels_cte("cores", "chains")},
members AS MATERIALIZED (
    SELECT x AS vertex_id, 'core' AS standing, label FROM labels
    UNION ALL
    SELECT s.x, 'border', min(label) FROM strong s JOIN labels l ON l.x = s.y
    WHERE s.x NOT IN (FROM cores) GROUP BY s.x
),
bridges AS (SELECT x FROM arcs JOIN members ON vertex_id = y GROUP BY x HAVING count(DISTINCT label) > 1)
SELECT vertex_id, coalesce(standing, if(vertex_id IN (FROM bridges), 'bridge', 'outlier')) AS standing,
       label AS cluster_id
FROM degrees LEFT JOIN members USING (vertex_id)"""

TRIANGLE_WEIGHTED_RANK = f"""WITH RECURSIVE {SUPPORTS_CTE},
shares AS MATERIALIZED (
    SELECT x, y, support / sum(support) OVER (PARTITION BY x) AS share, count(DISTINCT x) OVER () AS n
    FROM (SELECT unnest([u, v]) AS x, unnest([v, u]) AS y, support FROM supports WHERE support > 0)
),
walk(vertex_id, score, step) AS (
    SELECT DISTINCT x, 1 / n, 0 FROM shares
    UNION ALL
    SELECT y, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * share), step + 1
    FROM walk JOIN shares ON x = vertex_id WHERE step < 20 GROUP BY y, n, step
)
SELECT vertex_id, score FROM walk WHERE step = 20"""
