WITH requests AS (${distinct_requests})
SELECT
    id AS nutzer_id,
    email,
    (SELECT count(*) FROM interessiert_an t WHERE t.nutzer_id = u.id) AS interest_count,
    (SELECT count(*) FROM nutzer_hobby t WHERE t.nutzer_id = u.id) AS hobby_count,
    (SELECT count(*) FROM nutzer_hobby_praeferenz t WHERE t.nutzer_id = u.id) AS rating_count,
    (SELECT count(*) FROM likes WHERE liker_id = u.id) AS likes_given,
    (SELECT count(*) FROM likes WHERE liked_nutzer_id = u.id) AS likes_received,
    (SELECT count(*) FROM messages WHERE sending_nutzer_id = u.id) AS messages_sent,
    (SELECT count(*) FROM messages WHERE receiving_nutzer_id = u.id) AS messages_received,
    (SELECT count(*) FROM requests WHERE email_key = u.email_key) AS request_count
FROM (${keyed_users}) u
WHERE email_key IN (SELECT email_key FROM requests WHERE kind = 'export')
