WITH requests AS (${distinct_requests})
SELECT 'likes' AS table_name, 'self_like' AS rule, liker_id || ':' || liked_nutzer_id AS row_key
FROM likes WHERE liker_id = liked_nutzer_id
UNION ALL
SELECT 'nutzer_hobby_praeferenz', 'rating_range', nutzer_id || ':' || hobby_id
FROM nutzer_hobby_praeferenz WHERE praeferenz < -100 OR praeferenz > 100
UNION ALL
SELECT 'account_requests', 'picture_content', request_id::VARCHAR
FROM requests WHERE kind = 'picture' AND picture_bytes IS NULL AND picture_link IS NULL
UNION ALL
SELECT 'account_requests', 'self_friendship', request_id::VARCHAR
FROM requests WHERE kind = 'friend' AND email_key = friend_key
