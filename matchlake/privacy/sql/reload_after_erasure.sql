-- The second load changes nothing but the messages without a key between remaining users, which it doubles.
WITH asked AS (
    SELECT email_key FROM (${distinct_requests}) WHERE kind = 'erase' AND email_key IS NOT NULL
), users AS MATERIALIZED (
    FROM (${migrate_all}) WHERE email NOT IN (FROM asked)
), elements AS MATERIALIZED (
    SELECT kind, sender.id AS from_id, receiver.id AS to_id,
        sender.id IS NOT NULL AND receiver.id IS NOT NULL AS both_remain,
        if(both_remain AND (zeitstempel IS NULL OR conversation_id IS NULL), 2, 1) AS copies
    FROM (${migrated_activity}) first_load
    LEFT JOIN users sender ON sender.id = first_load.from_id
    LEFT JOIN users receiver ON receiver.id = first_load.to_id
)
SELECT email, interest_count, hobby_count, rating_count, rating_sum,
    (SELECT count(*) FROM elements WHERE kind = 'like' AND both_remain AND from_id = u.id) AS likes_sent,
    (SELECT count(*) FROM elements WHERE kind = 'like' AND both_remain AND to_id = u.id) AS likes_received,
    (SELECT coalesce(sum(copies), 0)::BIGINT FROM elements WHERE kind = 'message' AND from_id = u.id) AS messages_sent,
    (SELECT coalesce(sum(copies), 0)::BIGINT FROM elements WHERE kind = 'message' AND to_id = u.id)
        AS messages_received,
    (SELECT count(*) FROM elements WHERE kind = 'message' AND NOT both_remain AND coalesce(from_id, to_id) = u.id)
        AS anonymous_messages
FROM users u
