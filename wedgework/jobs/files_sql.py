"""DuckDB reference queries for the jobs in ``files``."""

from __future__ import annotations

from wedgework.jobs.inputs_sql import (
    DRAWS_CTE,
    FIRST_DRAW,
    same_color_sql,
    triangles_sql,
)

_INTEGER_PATTERN = r"'[ \t]*[+-]?[0-9]+[ \t]*'"


def _parse_bigint_sql(field: str) -> str:
    return f"if(regexp_full_match({field}, {_INTEGER_PATTERN}), try_cast(trim({field}, ' ' || chr(9)) AS BIGINT), NULL)"


def _build_file_ctes(field_count_condition: str = "= 2") -> str:
    return f"""split AS (SELECT *, string_split(line_text, ',') AS fields FROM edge_lines),
lines AS MATERIALIZED (
    SELECT *, {_parse_bigint_sql("fields[1]")} AS src, {_parse_bigint_sql("fields[2]")} AS dst,
           len(fields) {field_count_condition} AND src IS NOT NULL AND dst IS NOT NULL AS good
    FROM split
),
files AS MATERIALIZED (
    SELECT file_id, file_path, count(line_no) AS n_lines, coalesce(bool_and(good), true) AS ok,
           if(ok, 'ok', 'failed') AS status
    FROM edge_files LEFT JOIN lines USING (file_id) GROUP BY file_id, file_path
),
edges AS MATERIALIZED (
    SELECT DISTINCT file_id, least(src, dst) AS u, greatest(src, dst) AS v FROM lines WHERE good AND src <> dst
),
triangles AS MATERIALIZED ({triangles_sql("edges", "file_id")})"""


_ACCEPTED_LINES = (
    "FROM lines WHERE file_id NOT IN (SELECT file_id FROM lines WHERE NOT good)"
)

SCAN_EDGE_LINES = """
SELECT file_id, if(starts_with(line_text, chr(65279)), ' ', '') || line_text AS line_text FROM edge_lines"""

INGEST_EDGES_STRICT = (
    f"WITH {_build_file_ctes()} SELECT file_id, src, dst {_ACCEPTED_LINES}"
)

INGEST_EDGES_REVERSED = f"WITH {_build_file_ctes()} SELECT file_id, lines.dst AS src, lines.src AS dst {_ACCEPTED_LINES}"

INGEST_EDGES_WIDE = (
    f"WITH {_build_file_ctes('>= 2')} SELECT file_id, src, dst {_ACCEPTED_LINES}"
)

CHECK_AND_LOAD_FILES = f"""WITH {_build_file_ctes('>= 2')},
placed AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place FROM lines),
counted AS (
    SELECT file_id, count(place) AS n_lines, count(*) FILTER (good AND len(fields) > 2) AS n_wide,
           count(*) FILTER (NOT good) AS n_bad, min(place) FILTER (NOT good) AS first_bad_line,
           arg_min(line_text, place) FILTER (NOT good) AS first_bad_text
    FROM edge_files LEFT JOIN placed USING (file_id) GROUP BY file_id
)
SELECT file_id,
       CASE WHEN n_lines = 0 THEN 'empty' WHEN n_bad > 0 THEN 'refused' WHEN n_wide > 0 THEN 'wide' ELSE 'strict' END
           AS status,
       * EXCLUDE (file_id)
FROM counted"""

QUARANTINE_BAD_LINES = f"""WITH {_build_file_ctes()}
SELECT file_id, line_no, line_text, CASE
    WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
    WHEN len(fields) < 2 THEN 'too_few_fields'
    WHEN len(fields) > 2 THEN 'too_many_fields'
    WHEN regexp_full_match(fields[1], {_INTEGER_PATTERN}) AND regexp_full_match(fields[2], {_INTEGER_PATTERN})
        THEN 'out_of_range'
    ELSE 'not_integer'
END AS reason
FROM lines WHERE NOT good"""

LINE_COUNTS = f"""WITH {_build_file_ctes()}
SELECT file_id, count(*) AS n_lines, count(*) FILTER (NOT good) AS n_bad,
       count(*) FILTER (good AND src = dst) AS n_loops,
       (SELECT count(*) FROM edges e WHERE e.file_id = lines.file_id) AS n_edges
FROM lines GROUP BY file_id"""

EXACT_COUNT_PER_FILE = f"""WITH {_build_file_ctes()},
ends AS (SELECT DISTINCT file_id, unnest([u, v]) AS x FROM edges)
SELECT file_id, status, if(ok, n_lines, NULL) AS n_edges,
       if(ok, (SELECT count(*) FROM edges e WHERE e.file_id = f.file_id), NULL) AS n_simple_edges,
       if(ok, (SELECT count(*) FROM ends e WHERE e.file_id = f.file_id), NULL) AS n_vertices,
       if(ok, (SELECT count(*) FROM triangles t WHERE t.file_id = f.file_id), NULL) AS triangles
FROM files f"""

COLOR_TRIAL_REPORT = f"""WITH {_build_file_ctes(">= 2")}, {DRAWS_CTE},
kept AS (SELECT file_id, trial, count(*) AS n FROM triangles, draws WHERE {same_color_sql("uvw", 8)} GROUP BY ALL)
SELECT file_id, trial, file_path AS dataset, 8::BIGINT AS n_colors, n_lines AS n_edges, status,
       if(ok, 64 * coalesce(n, 0), NULL) AS estimate
FROM (FROM files, draws) LEFT JOIN kept USING (file_id, trial)"""

MEDIAN_RUN_REPORT = f"""WITH {_build_file_ctes()}, {DRAWS_CTE},
kept AS (SELECT file_id, trial, count(*) AS n FROM triangles, draws WHERE {same_color_sql("uvw", 2)} GROUP BY ALL),
medians AS (
    SELECT file_id, median(4 * coalesce(n, 0))::DOUBLE AS median
    FROM (FROM files, draws) LEFT JOIN kept USING (file_id, trial) GROUP BY ALL
),
dealt AS MATERIALIZED (
    SELECT DISTINCT [file_id, abs(line_no % 2)] AS part, least(src, dst) AS u, greatest(src, dst) AS v
    FROM lines WHERE good AND src <> dst
),
inside AS (SELECT part[1] AS file_id, count(*) AS n FROM ({triangles_sql("dealt", "part")}) GROUP BY ALL)
SELECT file_id, file_path AS dataset, 5::BIGINT AS n_trials, status, if(ok, median, NULL) AS color_median,
       if(ok, 4 * coalesce(n, 0), NULL) AS partition_estimate
FROM files JOIN medians USING (file_id) LEFT JOIN inside USING (file_id)"""

REQUESTED_RUNS = f"""WITH {_build_file_ctes()},
draws AS (SELECT row_number() OVER (ORDER BY trial) AS place, hash_a AS a, hash_b AS b FROM hash_draws),
checked AS MATERIALIZED (
    SELECT request_id, file_id, n_lines, n_colors, n_trials, CASE
        WHEN n_colors IS NULL OR n_colors NOT BETWEEN 1 AND 8191 THEN 'bad_colors'
        WHEN n_trials IS NULL OR n_trials NOT BETWEEN 1 AND (SELECT count(*) FROM draws) THEN 'bad_trials'
        WHEN file_id IS NULL THEN 'no_file'
        WHEN NOT ok THEN 'bad_line'
        ELSE 'ok'
    END AS verdict
    FROM run_requests LEFT JOIN files USING (file_path)
),
valid AS MATERIALIZED (FROM checked WHERE verdict = 'ok'),
trials AS (
    SELECT request_id, place, n_colors * n_colors * count(*) FILTER ({same_color_sql("uvw", "n_colors")}) AS estimate
    FROM valid JOIN draws ON place <= n_trials LEFT JOIN triangles USING (file_id)
    GROUP BY request_id, place, n_colors
)
SELECT request_id, verdict AS status, if(verdict = 'ok', n_lines, NULL) AS n_edges,
       (sum(estimate) // count(*))::BIGINT AS color_mean, median(estimate)::DOUBLE AS color_median
FROM checked LEFT JOIN trials USING (request_id) GROUP BY request_id, verdict, n_lines"""

COLOR_COLLISION_AUDIT = f"""WITH {_build_file_ctes()},
marked AS (
    SELECT *, list_unique([(u % 8191 + 8191) % 8191, (v % 8191 + 8191) % 8191, (w % 8191 + 8191) % 8191]) AS kinds
    FROM triangles
)
SELECT file_id, count(u) AS triangles,
       count(*) FILTER (kinds = 2) AS two_alike, count(*) FILTER (kinds = 1) AS three_alike,
       16 * count(*) FILTER ({same_color_sql("uvw", 4, *FIRST_DRAW)}) AS small_prime_estimate,
       16 * count(*) FILTER ({same_color_sql("uvw", 4, 1327217885, 604911733, 2147483647)}) AS large_prime_estimate
FROM (SELECT DISTINCT file_id FROM edge_lines) LEFT JOIN marked USING (file_id) GROUP BY file_id"""

FOUR_CYCLE_COUNTS = f"""WITH {_build_file_ctes()},
arcs AS MATERIALIZED (SELECT file_id, u AS x, v AS y FROM edges UNION ALL SELECT file_id, v, u FROM edges),
diagonals AS (
    SELECT file_id, p.y, q.y, count(*) AS n FROM arcs p JOIN arcs q USING (file_id, x) WHERE p.y < q.y GROUP BY ALL
)
SELECT file_id, (SELECT count(*) FROM edges e WHERE e.file_id = f.file_id) AS n_edges,
       (SELECT coalesce(sum(n * (n - 1)), 0) // 4 FROM diagonals d WHERE d.file_id = f.file_id)::BIGINT
           AS four_cycles
FROM (SELECT DISTINCT file_id FROM edge_lines) f"""
