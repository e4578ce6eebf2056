"""DuckDB reference queries for the jobs in ``estimates`` that do not sample edges at random."""

from wedgework.jobs.inputs_sql import (
    DRAWS_CTE,
    FIRST_DRAW,
    SUPPORTS_CTE,
    TRIANGLES_CTE,
    color_sql,
    same_color_sql,
    triangles_sql,
)

NODE_COLOR_ESTIMATE = f"""WITH {TRIANGLES_CTE},
colors AS (
    SELECT color,
           (SELECT count(*) FROM edges
            WHERE {same_color_sql("uv", 4, *FIRST_DRAW)} AND {color_sql("u", 4, *FIRST_DRAW)} = color) AS n_edges,
           (SELECT count(*) FROM triangles
            WHERE {same_color_sql("uvw", 4, *FIRST_DRAW)} AND {color_sql("u", 4, *FIRST_DRAW)} = color) AS triangles
    FROM range(4) r(color)
)
SELECT *, (16 * sum(triangles) OVER ())::BIGINT AS estimate FROM colors"""

EXISTING_LAYOUT_ESTIMATE = f"""WITH edges AS MATERIALIZED (
    SELECT DISTINCT shard, least(src, dst) AS u, greatest(src, dst) AS v FROM graph_edges WHERE src <> dst
),
triangles AS MATERIALIZED ({triangles_sql("edges", "shard")}),
shards AS (
    SELECT s::INTEGER AS shard,
           (SELECT count(*) FROM graph_edges g WHERE g.shard = s) AS n_records,
           (SELECT count(*) FROM edges e WHERE e.shard = s) AS n_edges,
           (SELECT count(*) FROM triangles t WHERE t.shard = s) AS triangles
    FROM range(8) r(s)
)
SELECT *, (64 * sum(triangles) OVER ())::BIGINT AS estimate FROM shards"""

REPEATED_COLOR_ESTIMATES = f"""WITH {TRIANGLES_CTE}, {DRAWS_CTE}
SELECT *, 16 * sampled AS estimate FROM (
    SELECT trial, (SELECT count(*) FROM edges WHERE {same_color_sql("uv", 4)}) AS n_edges,
           (SELECT count(*) FROM triangles WHERE {same_color_sql("uvw", 4)}) AS sampled
    FROM draws
)"""

RESUMABLE_COLOR_TRIALS = f"""WITH {TRIANGLES_CTE}
SELECT *, 64 * sampled AS estimate FROM (
    SELECT trial, (SELECT count(*) FROM edges WHERE {same_color_sql("uv", 8, "hash_a", "hash_b")}) AS n_edges,
           (SELECT count(*) FROM triangles WHERE {same_color_sql("uvw", 8, "hash_a", "hash_b")}) AS sampled
    FROM hash_draws
)"""

TRIALS_UNTIL_STABLE = f"""WITH {TRIANGLES_CTE},
trials AS (
    SELECT trial, 16 * (SELECT count(*) FROM triangles WHERE {same_color_sql("uvw", 4, "hash_a", "hash_b")}) AS estimate
    FROM hash_draws
),
running AS MATERIALIZED (
    SELECT *, avg(estimate) OVER w AS running_mean, stddev_samp(estimate) OVER w / sqrt(count(*) OVER w) AS std_error,
           count(*) OVER w >= 3 AND running_mean > 0 AND std_error <= 0.01 * running_mean AS stable
    FROM trials WINDOW w AS (ORDER BY trial)
)
FROM running r WHERE NOT EXISTS (FROM running earlier WHERE earlier.stable AND earlier.trial < r.trial)"""

COLOR_COUNT_SEARCH = f"""WITH {TRIANGLES_CTE},
tried AS MATERIALIZED (
    SELECT c AS n_colors, (SELECT count(*) FROM edges WHERE {same_color_sql("uv", "c", *FIRST_DRAW)}) AS n_edges,
           (SELECT count(*) FROM triangles WHERE {same_color_sql("uvw", "c", *FIRST_DRAW)}) AS sampled
    FROM (SELECT unnest([64, 32, 16, 8, 4, 2, 1])::BIGINT AS c)
),
final AS (SELECT max(n_colors) AS c FROM tried WHERE sampled >= 1000 OR n_colors = 1)
SELECT tried.*, n_colors * n_colors * sampled AS estimate, n_colors = c AS chosen
FROM tried JOIN final ON n_colors >= c"""

ESTIMATOR_ERROR_FORECAST = f"""WITH {SUPPORTS_CTE},
totals AS (
    SELECT coalesce(sum(support), 0) // 3 AS t, coalesce(sum(support * (support - 1) // 2), 0) AS k FROM supports
),
variances AS (
    SELECT *, t * (c * c - 1) + 2 * k * (c - 1) AS variance
    FROM (SELECT *, unnest([1, 2, 4, 8, 16, 32, 64])::BIGINT AS c FROM totals)
)
SELECT c AS n_colors, t::BIGINT AS triangles, k::BIGINT AS shared_pairs,
       sqrt(t * (c * c - 1)) AS partition_sd, sqrt(variance) AS color_sd,
       if(t = 0, NULL, greatest(1, (10000 * variance + t * t - 1) // (t * t)))::BIGINT AS trials_needed
FROM variances"""

LOCAL_TRIANGLE_ESTIMATES = f"""WITH {TRIANGLES_CTE}, {DRAWS_CTE},
kept AS (SELECT unnest([u, v, w]) AS x FROM triangles, draws WHERE {same_color_sql("uvw", 4)})
SELECT vertex_id, degree, count(x) AS sampled, 16 * count(x) / 5 AS estimate
FROM degrees LEFT JOIN kept ON x = vertex_id GROUP BY ALL"""

CHOSEN_ESTIMATOR_SWEEP = f"""WITH {TRIANGLES_CTE}, {DRAWS_CTE},
survivors AS (
    SELECT c, {color_sql("u", "c")} AS color FROM triangles, draws, (VALUES (2), (4), (8)) settings(c)
    WHERE {same_color_sql("uvw", "c")}
),
cells AS (FROM (VALUES ('NodeColors'), ('VertexSample')) m(method), (VALUES (2::BIGINT), (4), (8)) s(n_colors))
SELECT method, n_colors, 5::BIGINT AS n_trials,
       (coalesce(sum(if(method = 'NodeColors', c * c, if(color = 0, c * c * c, 0))), 0) // 5)::BIGINT AS mean_estimate
FROM cells LEFT JOIN survivors ON c = n_colors GROUP BY method, n_colors"""
