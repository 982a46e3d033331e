WITH directory AS (${user_directory})
SELECT
    least(a.id, b.id) AS nutzer_id_1, greatest(a.id, b.id) AS nutzer_id_2,
    friend_status AS zustand, requested_at AS send_at, responded_at
FROM (${distinct_requests}) r
JOIN directory a ON a.email_key = r.email_key
JOIN directory b ON b.email_key = r.friend_key
WHERE kind = 'friend' AND a.id <> b.id AND coalesce(length(friend_status), 0) <= 100
QUALIFY row_number() OVER (PARTITION BY nutzer_id_1, nutzer_id_2 ORDER BY request_id) = 1
