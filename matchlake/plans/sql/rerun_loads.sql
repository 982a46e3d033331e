WITH hobby_users AS (${load_hobbies}), directory AS (
    SELECT email_key, id FROM (${user_directory})
    UNION ALL
    SELECT email, (1::BIGINT << 62) + row_number() OVER (ORDER BY email)
    FROM (SELECT email FROM (${load_profiles}) WHERE is_new UNION SELECT email FROM hobby_users WHERE is_new)
), stored_likes AS (FROM likes), stored_messages AS (FROM messages), added AS (
    SELECT * FROM (${judged_elements}) WHERE fate = 'newly_stored'
), new_labels AS (
    SELECT * FROM (${extend_dimensions}) WHERE stored_id IS NULL
), growth (table_name, rows_before, by_first, by_second) AS (
    SELECT 'geschlecht', count(*), (SELECT count(*) FROM new_labels WHERE dimension = 'geschlecht'), 0 FROM geschlecht
    UNION ALL
    SELECT 'hobby', count(*), (SELECT count(*) FROM new_labels WHERE dimension = 'hobby'), 0 FROM hobby
    UNION ALL
    SELECT 'nutzer', count(*), (SELECT count(*) FROM directory ANTI JOIN nutzer USING (id)), 0 FROM nutzer
    UNION ALL
    SELECT 'interessiert_an', count(*), (SELECT count(*) FROM (${merge_interest_links}) WHERE is_new), 0
    FROM interessiert_an
    UNION ALL
    SELECT 'nutzer_hobby', count(*), (SELECT coalesce(sum(hobby_count), 0)::BIGINT FROM hobby_users)
        - count(DISTINCT (nutzer_id, hobby_id))
        FILTER (nutzer_id IN (SELECT id FROM nutzer) AND hobby_id IN (SELECT id FROM hobby)), 0
    FROM nutzer_hobby
    UNION ALL
    SELECT 'nutzer_hobby_praeferenz', count(*), (SELECT count(*) FROM (${merge_hobby_ratings}) WHERE is_new), 0
    FROM nutzer_hobby_praeferenz
    UNION ALL
    SELECT 'likes', count(*), (SELECT count(*) FROM added WHERE kind = 'like'), 0 FROM likes
    UNION ALL
    SELECT 'messages', count(*), (SELECT count(*) FROM added WHERE kind = 'message'),
        (SELECT count(*) FROM added WHERE kind = 'message' AND (zeitstempel IS NULL OR conversation_id IS NULL))
    FROM messages
)
SELECT table_name, rows_before, rows_before + by_first AS rows_after_first,
    rows_after_first + by_second AS rows_after_second
FROM growth
