WITH texts AS (
    SELECT doc_id, ${doc_id_crc32} % 5 = 1 AS held_out,
        list_append(regexp_extract_all(${ascii_lower_text}, '[^\x20\x09-\x0D]+'), ' ') AS tokens
    FROM documents
), tokens AS (
    SELECT *, lag(token, 1, ' ') OVER reading AS before, lag(token, 2, ' ') OVER reading AS earlier
    FROM (SELECT doc_id, held_out, unnest(tokens) AS token, unnest(range(len(tokens))) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), training AS (
    FROM tokens WHERE NOT held_out
), totals AS (
    SELECT count(*) AS total, count(DISTINCT token) AS kinds, count(DISTINCT doc_id) AS texts FROM training
), counted AS (
    SELECT *,
        count(*) FILTER (NOT held_out) OVER (PARTITION BY token) AS c1,
        count(*) FILTER (NOT held_out) OVER (PARTITION BY before, token) AS c2,
        count(*) FILTER (NOT held_out) OVER (PARTITION BY earlier, before, token) AS c3
    FROM tokens, totals
), smoothed AS (
    SELECT doc_id, held_out, c1, total,
        (c1 + 0.5::DOUBLE) / (total + 0.5 * (kinds + 1)) AS p1,
        (c2 + 1000 * p1) / (lag(c1, 1, texts) OVER (PARTITION BY doc_id ORDER BY place) + 1000) AS p2,
        coalesce((c3 + 1000 * p2) / (lag(c2) OVER (PARTITION BY doc_id ORDER BY place) + 1000), p2) AS p3
    FROM counted
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (c1 > 0) AS n_known, total AS train_tokens,
    sum(log10(p1)) AS base_score, sum(log10(p3)) AS score
FROM smoothed GROUP BY doc_id, held_out, total
