"""DuckDB SQL equivalents of the jobs in ``queries`` that do not depend on a learned model or hash."""

REPEATED_PASSAGE_REPORT = r"""WITH texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS MATERIALIZED (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER fifty) AS content FROM words
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50
),
repeats AS (SELECT doc_id, place, 1 AS opens FROM windows QUALIFY min(doc_id) OVER (PARTITION BY content) < doc_id),
judged AS MATERIALIZED (
    SELECT doc_id, place, word, count(opens) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS gone
    FROM words LEFT JOIN repeats USING (doc_id, place)
),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM judged WHERE gone),
spans AS (SELECT doc_id, min(place) AS first, max(place) + 1 AS past FROM runs GROUP BY doc_id, run)
SELECT doc_id, len(words) AS n_words,
       (SELECT count(*) FROM judged j WHERE j.doc_id = t.doc_id AND gone) AS n_removed,
       (SELECT sha256(coalesce(string_agg(word, ' ' ORDER BY place), ''))
        FROM judged j WHERE j.doc_id = t.doc_id AND NOT gone) AS kept_sha256,
       (SELECT coalesce(string_agg(first || ':' || past, ',' ORDER BY first), '')
        FROM spans s WHERE s.doc_id = t.doc_id) AS removed_spans
FROM texts t"""
