WITH mentions AS (
    SELECT *, nullif(array_to_string(string_split(email, '@')[:-2], '@'), '') AS local_name FROM (${email_mentions})
), known AS (
    SELECT DISTINCT email, local_name FROM mentions WHERE place IN ('sheet', 'stored')
)
SELECT x.email, min(k.email) AS candidate_email, count(DISTINCT k.email) AS candidate_count, min(x.seq) AS first_seq
FROM mentions x
JOIN known k USING (local_name)
WHERE x.place = 'xml' AND x.email NOT IN (SELECT email FROM known)
GROUP BY x.email
