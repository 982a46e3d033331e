WITH primary_keys (table_name, id) AS (
    SELECT 'geschlecht', [id] FROM geschlecht
    UNION ALL SELECT 'hobby', [id] FROM hobby
    UNION ALL SELECT 'nutzer', [id] FROM nutzer
    UNION ALL SELECT 'interessiert_an', [nutzer_id, interesse] FROM interessiert_an
    UNION ALL SELECT 'nutzer_hobby', [nutzer_id, hobby_id] FROM nutzer_hobby
    UNION ALL SELECT 'nutzer_hobby_praeferenz', [nutzer_id, hobby_id] FROM nutzer_hobby_praeferenz
    UNION ALL SELECT 'likes', [liker_id, liked_nutzer_id] FROM likes
    UNION ALL SELECT 'messages', [id] FROM messages
), keys (table_name, rule, id, value) AS (
    SELECT table_name, 'primary_key', id, id::VARCHAR FROM primary_keys
    UNION ALL SELECT 'geschlecht', 'label', [id], geschlechtsidentitaet FROM geschlecht
    UNION ALL SELECT 'hobby', 'label', [id], hobby_name FROM hobby
    UNION ALL SELECT 'nutzer', 'email', [id], email_key FROM (${keyed_users})
    UNION ALL SELECT 'messages', 'message_key', [id],
        sending_nutzer_id || ':' || receiving_nutzer_id || ':' || conversation_id || ':' || epoch_us(zeitstempel)
    FROM messages
)
SELECT
    table_name,
    rule,
    array_to_string(id, ':') AS row_key,
    array_to_string(min(id) OVER same_key, ':') AS first_row_key,
    count(*) OVER same_key AS group_size
FROM keys
WHERE value IS NOT NULL
WINDOW same_key AS (PARTITION BY table_name, rule, value)
QUALIFY group_size > 1
