"""DuckDB reference queries for the jobs in ``measures``."""

from wedgework.jobs.inputs_sql import (
    EDGES_CTE,
    FIRST_DRAW,
    SUPPORTS_CTE,
    TRIANGLES_CTE,
    VERTICES_CTE,
    same_color_sql,
    triangles_sql,
)

EXACT_TRIANGLE_COUNT = (
    f"WITH {TRIANGLES_CTE} SELECT count(*) AS triangles FROM triangles"
)

TRIANGLE_LIST = f"WITH {TRIANGLES_CTE} SELECT u, v, w FROM triangles"

ORDERED_WEDGE_COUNTS = f"""WITH {TRIANGLES_CTE},
sides AS (SELECT x, count(*) FILTER (y < x) AS n_lower, count(*) FILTER (y > x) AS n_higher FROM arcs GROUP BY x)
SELECT x AS vertex_id, n_lower, n_higher, n_lower * n_higher AS wedges, count(v) AS closed
FROM sides LEFT JOIN triangles ON v = x GROUP BY ALL"""

VERTEX_CLUSTERING = f"WITH {VERTICES_CTE} FROM vertices"

GRAPH_TRANSITIVITY = f"""WITH {VERTICES_CTE},
totals AS (
    SELECT count(*) AS n_vertices, (SELECT count(*) FROM edges) AS n_edges,
           (SELECT count(*) FROM triangles) AS triangles,
           coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS wedges, avg(clustering) AS mean_clustering
    FROM vertices
)
SELECT * EXCLUDE mean_clustering, 3 * triangles / nullif(wedges, 0) AS transitivity, mean_clustering FROM totals"""

EDGE_SUPPORT = f"""WITH {SUPPORTS_CTE}
SELECT u, v, support, coalesce(support / nullif(p.degree + q.degree - 2 - support, 0), 0) AS overlap
FROM supports JOIN degrees p ON p.vertex_id = u JOIN degrees q ON q.vertex_id = v"""

TOP_TRIANGLE_VERTICES = f"""WITH {VERTICES_CTE}
SELECT row_number() OVER (ORDER BY triangles DESC, vertex_id) AS rank_no, vertex_id, degree, triangles,
       triangles / (SELECT count(*) FROM triangles) AS share
FROM vertices WHERE triangles > 0 QUALIFY rank_no <= 100"""

CLUSTERING_BY_DEGREE = f"""WITH {VERTICES_CTE}
SELECT degree, count(*) AS n_vertices, count(*) FILTER (triangles = 0) AS n_without,
       sum(triangles)::BIGINT AS corners, avg(clustering) AS mean_clustering
FROM vertices GROUP BY degree"""

EGO_NETWORK_CUTS = f"""WITH {VERTICES_CTE},
around AS (SELECT x AS vertex_id, sum(degree)::BIGINT AS reach FROM arcs JOIN degrees ON vertex_id = y GROUP BY x)
SELECT vertex_id, degree + 1 AS n_members, degree + triangles AS inner_edges,
       degree + reach - 2 * inner_edges AS cut_edges,
       cut_edges / nullif(least(degree + reach, (SELECT count(*) FROM arcs) - degree - reach), 0) AS conductance
FROM vertices JOIN around USING (vertex_id)"""

HUB_REMOVAL_IMPACT = f"""WITH {TRIANGLES_CTE},
ranked AS MATERIALIZED (SELECT row_number() OVER (ORDER BY degree DESC, vertex_id) AS rank_no, * FROM degrees),
edge_steps AS MATERIALIZED (
    SELECT min(rank_no) AS step FROM (SELECT u, v, unnest([u, v]) AS vertex_id FROM edges)
    JOIN ranked USING (vertex_id) GROUP BY u, v
),
triangle_steps AS MATERIALIZED (
    SELECT min(rank_no) AS step FROM (SELECT *, unnest([u, v, w]) AS vertex_id FROM triangles)
    JOIN ranked USING (vertex_id) GROUP BY u, v, w
)
SELECT *, (SELECT count(*) FROM edge_steps WHERE step > rank_no) AS edges_left,
       (SELECT count(*) FROM triangle_steps WHERE step > rank_no) AS triangles_left,
       (SELECT count(*) FROM triangle_steps WHERE step = rank_no) AS triangles_lost
FROM ranked WHERE rank_no <= 20"""

DIRECTED_TRIANGLE_CENSUS = f"""WITH {TRIANGLES_CTE},
directed AS (SELECT DISTINCT src, dst FROM graph_edges),
shapes AS (
    SELECT list_sort([count(*) FILTER (src = u), count(*) FILTER (src = v), count(*) FILTER (src = w)]) AS outs,
           count(DISTINCT dst) AS n_targets
    FROM (SELECT *, unnest([u, u, v, v, w, w]) AS src, unnest([v, w, u, w, u, v]) AS dst FROM triangles)
    JOIN directed USING (src, dst) GROUP BY u, v, w
),
patterns(pattern, outs, n_targets) AS (
    VALUES ('cycle', [1, 1, 1], 3), ('transitive', [0, 1, 2], 2), ('mutual_in', [1, 1, 2], 2),
           ('mutual_out', [0, 2, 2], 3), ('mutual_chain', [1, 1, 2], 3), ('two_mutual', [1, 2, 2], 3),
           ('all_mutual', [2, 2, 2], 3)
)
SELECT pattern, count(shapes.outs) AS triangles FROM patterns LEFT JOIN shapes USING (outs, n_targets) GROUP BY ALL"""

HEAVIEST_TRIANGLES = f"""WITH {TRIANGLES_CTE},
weighted AS (
    SELECT t.u, t.v, t.w, min(copies) AS min_weight, sum(copies)::BIGINT AS total_weight
    FROM (SELECT *, unnest([u, u, v]) AS x, unnest([v, w, w]) AS y FROM triangles) t
    JOIN edges e ON e.u = x AND e.v = y GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY min_weight DESC, total_weight DESC, u, v, w) AS rank_no, *
FROM weighted QUALIFY rank_no <= 100"""

FOUR_CLIQUE_COUNTS = f"""WITH {TRIANGLES_CTE},
closed AS MATERIALIZED (SELECT p.* FROM paths p JOIN upward q ON q.x = p.x AND q.y = p.z),
longer AS MATERIALIZED (SELECT p.*, q.y AS top FROM closed p JOIN upward q ON q.x = p.z),
members AS (
    SELECT unnest([p.x, p.y, p.z, top]) AS vertex_id
    FROM longer p JOIN closed q ON q.x = p.x AND q.y = p.y AND q.z = top
)
SELECT vertex_id, count(*) AS cliques FROM members GROUP BY ALL"""

CIRCLE_COHESION = f"""WITH {EDGES_CTE},
members AS MATERIALIZED (SELECT DISTINCT circle_id, vertex_id FROM circle_members),
inside AS MATERIALIZED (
    SELECT p.circle_id, u, v FROM edges JOIN members p ON p.vertex_id = u
    JOIN members q ON q.vertex_id = v AND q.circle_id = p.circle_id
),
corners AS (
    SELECT circle_id, count(*) // 3 AS n, count(DISTINCT x) AS n_active
    FROM (SELECT circle_id, unnest([u, v, w]) AS x FROM ({triangles_sql("inside", "circle_id")})) GROUP BY ALL
)
SELECT circle_id, n_members, (SELECT count(*) FROM inside i WHERE i.circle_id = c.circle_id) AS n_edges,
       coalesce(n, 0) AS triangles, coalesce(n_active, 0) / nullif(n_members, 0) AS participation
FROM (SELECT circle_id, count(vertex_id) AS n_members FROM members GROUP BY ALL) c
LEFT JOIN corners USING (circle_id)"""

COPURCHASE_TRIANGLES = f"""WITH links AS MATERIALIZED (
    SELECT DISTINCT 0 AS graph, p.l_partkey AS u, q.l_partkey AS v FROM lineitem p JOIN lineitem q USING (l_orderkey)
    WHERE p.l_linenumber <> q.l_linenumber AND p.l_partkey < q.l_partkey
)
SELECT (SELECT count(*) FROM links) AS n_edges, count(*) AS triangles,
       16 * count(*) FILTER ({same_color_sql("uvw", 4, *FIRST_DRAW)}) AS estimate
FROM ({triangles_sql("links", "graph")})"""

PAIR_COMMON_NEIGHBORS = f"""WITH {EDGES_CTE},
sets AS (SELECT x, list(y) AS neighbors FROM arcs GROUP BY x),
pairs AS MATERIALIZED (
    SELECT pair_id, coalesce(list_contains(p.neighbors, dst), false) AS is_edge,
           coalesce(list_intersect(p.neighbors, q.neighbors), []) AS shared,
           coalesce(len(p.neighbors), 0) + coalesce(len(q.neighbors), 0) AS degree_sum
    FROM candidate_pairs LEFT JOIN sets p ON p.x = src LEFT JOIN sets q ON q.x = dst WHERE src <> dst
),
weights AS (
    SELECT pair_id, sum(1 / ln(degree)) AS weight
    FROM (SELECT pair_id, unnest(shared) AS vertex_id FROM pairs) JOIN degrees USING (vertex_id) GROUP BY ALL
),
scores AS (
    SELECT pair_id, is_edge, len(shared) AS n_common,
           coalesce(n_common / nullif(degree_sum - n_common, 0), 0) AS jaccard, coalesce(weight, 0) AS adamic_adar
    FROM pairs LEFT JOIN weights USING (pair_id)
)
SELECT pair_id, is_edge, n_common, jaccard, adamic_adar FROM candidate_pairs LEFT JOIN scores USING (pair_id)"""

CLOSURE_SUGGESTIONS = f"""WITH {EDGES_CTE},
shared AS (
    SELECT p.y AS x, q.y AS y, count(*) AS n_common FROM arcs p JOIN arcs q ON p.x = q.x AND p.y <> q.y
    GROUP BY p.y, q.y HAVING count(*) >= 5
)
SELECT x AS vertex_id, row_number() OVER (PARTITION BY x ORDER BY n_common DESC, y) AS rank_no,
       y AS suggested_id, n_common
FROM shared ANTI JOIN arcs USING (x, y) QUALIFY rank_no <= 3"""
