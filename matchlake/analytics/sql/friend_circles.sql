WITH RECURSIVE friends AS MATERIALIZED (
    SELECT * FROM (${friendships_both_ways}) WHERE zustand = 'accepted'
), circles (id, circle_id) USING KEY (id) AS (
    SELECT id, id FROM nutzer
    UNION ALL
    SELECT f.other, min(changed.circle_id)
    FROM circles changed
    JOIN friends f ON f.one = changed.id
    JOIN recurring.circles held ON held.id = f.other AND held.circle_id > changed.circle_id
    GROUP BY f.other
)
SELECT
    id AS nutzer_id,
    circle_id,
    count(*) OVER (PARTITION BY circle_id) AS circle_size,
    (SELECT count(*) FROM friends WHERE one = id) AS friend_count
FROM circles
