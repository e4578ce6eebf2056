"""DuckDB reference query for the only job in ``models`` whose model has a closed-form solution."""

from wedgework.jobs.inputs_sql import VERTICES_CTE

TRIANGLE_DEGREE_OUTLIERS = f"""WITH {VERTICES_CTE},
points AS (SELECT *, ln(degree) AS x, ln(1 + triangles) AS y FROM vertices WHERE degree > 1),
line AS (
    SELECT if(min(degree) = max(degree), 0, regr_slope(y, x)) AS slope, avg(x) AS mean_x, avg(y) AS mean_y FROM points
),
fitted AS (SELECT *, y - mean_y - slope * (x - mean_x) AS residual FROM points, line),
spread AS (SELECT *, sqrt(avg(residual * residual) OVER ()) AS s FROM fitted)
SELECT vertex_id, degree, triangles, exp(residual) AS ratio, CASE
    WHEN s < 0.000001 THEN 'usual'
    WHEN residual > 2 * s THEN 'clique_like'
    WHEN residual < -2 * s THEN 'star_like'
    ELSE 'usual'
END AS verdict
FROM spread"""
