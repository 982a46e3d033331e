WITH erased AS (${erased_users})
SELECT 'nutzer' AS table_name, id::VARCHAR AS row_key, 'deleted' AS action, erased_at FROM erased
UNION ALL
SELECT 'interessiert_an', nutzer_id || ':' || interesse, 'deleted', erased_at
FROM interessiert_an JOIN erased ON id = nutzer_id
UNION ALL
SELECT 'nutzer_hobby', nutzer_id || ':' || hobby_id, 'deleted', erased_at
FROM nutzer_hobby JOIN erased ON id = nutzer_id
UNION ALL
SELECT 'nutzer_hobby_praeferenz', nutzer_id || ':' || hobby_id, 'deleted', erased_at
FROM nutzer_hobby_praeferenz JOIN erased ON id = nutzer_id
UNION ALL
SELECT 'likes', liker_id || ':' || liked_nutzer_id, 'deleted', least(a.erased_at, b.erased_at)
FROM likes
LEFT JOIN erased a ON a.id = liker_id
LEFT JOIN erased b ON b.id = liked_nutzer_id
WHERE coalesce(a.id, b.id) IS NOT NULL
UNION ALL
SELECT
    'messages',
    m.id::VARCHAR,
    CASE WHEN r.id IS NULL THEN 'sender_cleared' WHEN s.id IS NULL THEN 'receiver_cleared' ELSE 'both_cleared' END,
    least(s.erased_at, r.erased_at)
FROM messages m
LEFT JOIN erased s ON s.id = sending_nutzer_id
LEFT JOIN erased r ON r.id = receiving_nutzer_id
WHERE coalesce(s.id, r.id) IS NOT NULL
