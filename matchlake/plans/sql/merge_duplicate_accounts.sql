WITH later AS (
    SELECT u.id, d.id AS first_id
    FROM (${keyed_users}) u JOIN (${user_directory}) d USING (email_key) WHERE u.id <> d.id
), links (table_name, one, other) AS (
    SELECT 'interessiert_an', nutzer_id, interesse FROM interessiert_an
    UNION ALL SELECT 'nutzer_hobby', nutzer_id, hobby_id FROM nutzer_hobby
    UNION ALL SELECT 'nutzer_hobby_praeferenz', nutzer_id, hobby_id FROM nutzer_hobby_praeferenz
    UNION ALL SELECT 'likes', liker_id, liked_nutzer_id FROM likes
), moves AS (
    SELECT
        links.*,
        coalesce(a.first_id, one) AS new_one,
        coalesce(b.first_id, other) AS new_other,
        coalesce(a.id, b.id) IS NOT NULL AS affected
    FROM links
    LEFT JOIN later a ON a.id = one
    LEFT JOIN later b ON b.id = other AND table_name = 'likes'
)
SELECT table_name, one || ':' || other AS row_key, CASE
    WHEN table_name = 'likes' AND new_one = new_other THEN 'dropped'
    WHEN rank() OVER (PARTITION BY table_name, new_one, new_other ORDER BY affected, one, other) > 1 THEN 'dropped'
    ELSE 'moved'
END AS action
FROM moves
QUALIFY affected
UNION ALL
SELECT 'nutzer', id::VARCHAR, 'merged' FROM later
UNION ALL
SELECT 'messages', id::VARCHAR, 'moved' FROM messages
WHERE sending_nutzer_id IN (SELECT id FROM later) OR receiving_nutzer_id IN (SELECT id FROM later)
