WITH directory AS (${user_directory}), entries AS (
    SELECT doc._id AS owner, unnest(doc.friends) AS friend FROM (${user_documents})
)
SELECT
    least(a.id, b.id) AS nutzer_id_1, greatest(a.id, b.id) AS nutzer_id_2,
    count(*) AS mentions, count(DISTINCT a.id) = 2 AS mutual
FROM entries
JOIN directory a ON a.email_key = lower(nullif(trim(owner, ${white_space}), ''))
JOIN directory b ON b.email_key = lower(nullif(trim(friend, ${white_space}), ''))
WHERE a.id <> b.id
GROUP BY ALL
