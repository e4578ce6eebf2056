"""DuckDB reference queries for the jobs in ``feeds``, evaluated over the whole feed as a single batch."""

from wedgework.jobs.files_sql import LINE_COUNTS
from wedgework.jobs.inputs_sql import (
    DRAWS_CTE,
    EDGES_CTE,
    TRIANGLES_CTE,
    same_color_sql,
    triangles_sql,
)

_CHANGES = """changes AS MATERIALIZED (
    SELECT DISTINCT change_id, least(src, dst) AS u, greatest(src, dst) AS v, kind = 'add' AS present,
           make_timestamp(epoch_us(changed_at)) AS happened, make_timestamp(epoch_us(received_at)) AS received
    FROM edge_changes WHERE kind IN ('add', 'remove') AND changed_at IS NOT NULL AND src <> dst
),
latest AS MATERIALIZED (
    FROM changes QUALIFY row_number() OVER (PARTITION BY u, v ORDER BY happened DESC, change_id DESC) = 1
),
added AS MATERIALIZED (SELECT 0 AS graph, u, v, happened FROM latest WHERE present)"""

_FINAL = "final AS MATERIALIZED (FROM added UNION ALL SELECT 0, u, v, NULL FROM edges ANTI JOIN latest USING (u, v))"

MERGE_EDGE_CHANGES = f"WITH {EDGES_CTE}, {_CHANGES}, {_FINAL} SELECT u, v, happened AS last_added_at FROM final"

UPDATE_VERTEX_TRIANGLES = f"""WITH {TRIANGLES_CTE}, {_CHANGES}, {_FINAL},
corners AS (
    SELECT unnest([u, v, w]) AS vertex_id, was IS NOT NULL AS existed, graph IS NOT NULL AS remains
    FROM (SELECT *, 1 AS was FROM triangles) FULL JOIN ({triangles_sql("final", "graph")}) USING (u, v, w)
)
SELECT vertex_id, count(*) FILTER (existed) AS triangles_before, count(*) FILTER (NOT existed) AS gained,
       count(*) FILTER (NOT remains) AS lost, count(*) FILTER (remains) AS triangles_after
FROM corners GROUP BY vertex_id HAVING gained + lost > 0"""

DAILY_TRIANGLE_HISTORY = f"""WITH {EDGES_CTE}, {_CHANGES},
days AS (SELECT DISTINCT happened::DATE AS utc_day FROM changes),
states AS MATERIALIZED (
    SELECT utc_day, u, v, present FROM days JOIN changes ON happened::DATE <= utc_day
    QUALIFY row_number() OVER (PARTITION BY utc_day, u, v ORDER BY happened DESC, change_id DESC) = 1
),
daily AS MATERIALIZED (
    SELECT utc_day, u, v FROM states WHERE present
    UNION ALL SELECT utc_day, u, v FROM (FROM days, edges) ANTI JOIN states USING (utc_day, u, v)
),
ever AS MATERIALIZED (SELECT DISTINCT 0 AS graph, u, v FROM daily),
whole AS (
    SELECT utc_day
    FROM (SELECT *, unnest([u, u, v]) AS x, unnest([v, w, w]) AS y FROM ({triangles_sql("ever", "graph")})) t
    JOIN daily d ON d.u = x AND d.v = y GROUP BY utc_day, t.u, t.v, t.w HAVING count(*) = 3
)
SELECT utc_day, (SELECT count(*) FROM daily d WHERE d.utc_day = days.utc_day) AS n_edges,
       (SELECT count(*) FROM whole t WHERE t.utc_day = days.utc_day) AS triangles
FROM days"""

TRIANGLE_CLOSURE_TIMES = f"""WITH {_CHANGES},
firsts AS MATERIALIZED (SELECT u, v, epoch_us(min(happened)) AS t FROM changes WHERE present GROUP BY ALL),
times AS (
    SELECT list_sort([x.t, y.t, z.t]) AS t
    FROM firsts x JOIN firsts y ON y.u = x.v JOIN firsts z ON z.u = x.u AND z.v = y.v
)
SELECT (t[2] - t[1]) // 86400000000 AS open_days, (t[3] - t[2]) // 86400000000 AS close_days, count(*) AS triangles
FROM times GROUP BY ALL"""

STREAM_LINE_INGEST = LINE_COUNTS

STREAM_CHANGE_ACTIVITY = f"""WITH {_CHANGES}
SELECT date_trunc('hour', happened) AS hour_start, count(*) FILTER (present) AS n_adds,
       count(*) FILTER (NOT present) AS n_removes, list_unique(list(u) || list(v))::BIGINT AS n_vertices,
       count(*) FILTER (received > happened + INTERVAL 1 HOUR) AS n_late
FROM changes GROUP BY ALL"""

STREAM_VERTEX_TRIANGLES = f"""WITH {_CHANGES}
SELECT vertex_id, count(*) FILTER (is_edge) AS degree, count(*) FILTER (NOT is_edge) AS triangles
FROM (
    SELECT unnest([u, v]) AS vertex_id, true AS is_edge FROM added
    UNION ALL SELECT unnest([u, v, w]), false FROM ({triangles_sql("added", "graph")})
) GROUP BY ALL"""

STREAM_COLOR_ESTIMATES = f"""WITH {_CHANGES}, {DRAWS_CTE},
triangles AS MATERIALIZED ({triangles_sql("added", "graph")})
SELECT trial, (SELECT count(*) FROM added WHERE {same_color_sql("uv", 4)}) AS n_edges,
       16 * (SELECT count(*) FROM triangles WHERE {same_color_sql("uvw", 4)}) AS estimate
FROM draws"""

STREAM_WINDOW_TRIANGLES = f"""WITH {_CHANGES},
windowed AS MATERIALIZED (
    SELECT DISTINCT (happened::DATE - unnest([0, 1, 2]))::TIMESTAMP AS window_start, u, v FROM changes WHERE present
),
counts AS (SELECT window_start, count(*) AS n FROM ({triangles_sql("windowed", "window_start")}) GROUP BY ALL)
SELECT window_start, count(*) AS n_edges, coalesce(max(n), 0) AS triangles
FROM windowed LEFT JOIN counts USING (window_start) GROUP BY window_start"""
