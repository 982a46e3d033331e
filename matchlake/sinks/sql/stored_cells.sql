-- Every value of the stored tables as text, with the key of its row.
WITH stored_rows (table_name, row_key, content) AS (
    SELECT 'geschlecht', id::VARCHAR, to_json(t) FROM geschlecht t
    UNION ALL SELECT 'hobby', id::VARCHAR, to_json(t) FROM hobby t
    UNION ALL SELECT 'nutzer', id::VARCHAR, to_json(t) FROM nutzer t
    UNION ALL SELECT 'interessiert_an', nutzer_id || ':' || interesse, to_json(t) FROM interessiert_an t
    UNION ALL SELECT 'nutzer_hobby', nutzer_id || ':' || hobby_id, to_json(t) FROM nutzer_hobby t
    UNION ALL SELECT 'nutzer_hobby_praeferenz', nutzer_id || ':' || hobby_id, to_json(t) FROM nutzer_hobby_praeferenz t
    UNION ALL SELECT 'likes', liker_id || ':' || liked_nutzer_id, to_json(t) FROM likes t
    UNION ALL SELECT 'messages', id::VARCHAR, to_json(t) FROM messages t
)
SELECT table_name, cell.key AS column_name, row_key, cell.value AS value
FROM (SELECT table_name, row_key, unnest(map_entries(content::MAP(VARCHAR, VARCHAR))) AS cell FROM stored_rows)
