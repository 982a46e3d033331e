WITH sheet AS (${accepted_sheet_rows}), activity AS (${migrated_activity}), interests AS (
    SELECT email, unnest([interest_1, interest_2]) AS label FROM sheet
), ratings AS (
    SELECT email, arg_min(weight, (seq, pos)) AS weight
    FROM sheet JOIN (${parse_hobby_ratings}) USING (seq)
    GROUP BY email, hobby_name
)
SELECT
    u.* EXCLUDE (hobby_count),
    (SELECT count(DISTINCT label) FROM interests WHERE email = u.email) AS interest_count,
    hobby_count,
    (SELECT count(*) FROM ratings WHERE email = u.email) AS rating_count,
    (SELECT coalesce(sum(weight), 0)::BIGINT FROM ratings WHERE email = u.email) AS rating_sum,
    (SELECT count(*) FROM activity WHERE kind = 'like' AND from_id = u.id) AS likes_sent,
    (SELECT count(*) FROM activity WHERE kind = 'like' AND to_id = u.id) AS likes_received,
    (SELECT count(*) FROM activity WHERE kind = 'message' AND from_id = u.id) AS messages_sent,
    (SELECT count(*) FROM activity WHERE kind = 'message' AND to_id = u.id) AS messages_received
FROM (${migrated_users}) u
