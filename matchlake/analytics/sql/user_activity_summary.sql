WITH partners AS (
    SELECT sending_nutzer_id AS one, receiving_nutzer_id AS other FROM messages
    UNION SELECT receiving_nutzer_id, sending_nutzer_id FROM messages
)
SELECT
    id AS nutzer_id,
    (SELECT count(*) FROM likes WHERE liker_id = u.id) AS likes_given,
    (SELECT count(*) FROM likes WHERE liked_nutzer_id = u.id) AS likes_received,
    (
        SELECT count(*) FROM likes a JOIN likes b ON b.liker_id = a.liked_nutzer_id AND b.liked_nutzer_id = a.liker_id
        WHERE a.liker_id = u.id AND a.liker_id <> b.liker_id
    ) AS match_count,
    (SELECT count(*) FROM messages WHERE sending_nutzer_id = u.id) AS messages_sent,
    (SELECT count(*) FROM messages WHERE receiving_nutzer_id = u.id) AS messages_received,
    (SELECT count(*) FROM partners WHERE one = u.id AND other <> one) AS chat_partners,
    greatest(
        (SELECT max(zeitstempel) FROM likes WHERE liker_id = u.id),
        (SELECT max(zeitstempel) FROM messages WHERE sending_nutzer_id = u.id)
    ) AS last_active_at
FROM nutzer u
