WITH openings AS (
    SELECT l.*, (
        SELECT min(m.zeitstempel) FROM messages m
        WHERE sending_nutzer_id = liker_id AND receiving_nutzer_id = liked_nutzer_id AND m.zeitstempel >= l.zeitstempel
    ) AS wrote_at
    FROM likes l
    WHERE zeitstempel IS NOT NULL AND liker_id <> liked_nutzer_id
)
SELECT
    date_trunc('month', timezone('UTC', zeitstempel))::DATE AS like_month,
    count(*) AS like_count,
    count(*) FILTER (EXISTS (FROM likes r WHERE r.liker_id = o.liked_nutzer_id AND r.liked_nutzer_id = o.liker_id))
        AS returned,
    count(wrote_at) AS wrote,
    count(*) FILTER (EXISTS (
        FROM messages m
        WHERE sending_nutzer_id = liked_nutzer_id AND receiving_nutzer_id = liker_id AND m.zeitstempel > wrote_at
    )) AS answered
FROM openings o
GROUP BY 1
