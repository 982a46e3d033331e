WITH kinds AS (
    SELECT 'like' AS kind, count(*) AS rows_before FROM likes UNION ALL SELECT 'message', count(*) FROM messages
)
SELECT
    kind,
    count(outcome) AS elements,
    count(*) FILTER (outcome = 'unknown_owner') AS unknown_owner,
    count(*) FILTER (outcome = 'unknown_target') AS unknown_target,
    count(*) FILTER (outcome = 'quarantined') AS quarantined,
    count(*) FILTER (outcome = 'attempted') AS attempted,
    count(*) FILTER (fate = 'already_stored') AS already_stored,
    count(*) FILTER (fate = 'repeated') AS repeated,
    count(*) FILTER (fate = 'newly_stored') AS newly_stored,
    rows_before + newly_stored AS rows_after
FROM kinds
LEFT JOIN (${elements_against_stored}) USING (kind)
GROUP BY kind, rows_before
