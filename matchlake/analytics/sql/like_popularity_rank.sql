WITH RECURSIVE edges AS (
    SELECT liker_id AS giver, liked_nutzer_id AS receiver, count(*) OVER (PARTITION BY liker_id) AS degree
    FROM likes
    WHERE liker_id <> liked_nutzer_id AND liker_id IN (SELECT id FROM nutzer)
        AND liked_nutzer_id IN (SELECT id FROM nutzer)
), size AS (
    SELECT count(*)::DOUBLE AS n FROM nutzer
), scores (iteration, id, score) AS (
    SELECT 0, id, 1 / (FROM size) FROM nutzer
    UNION ALL
    SELECT
        iteration + 1,
        id,
        0.15 / (FROM size) + 0.85 * (
            coalesce(inflow, 0) + sum(if(id IN (SELECT giver FROM edges), 0, score)) OVER () / (FROM size)
        )
    FROM scores
    LEFT JOIN (
        SELECT receiver AS id, sum(score / degree) AS inflow FROM edges JOIN scores ON id = giver GROUP BY receiver
    ) USING (id)
    WHERE iteration < 10
)
SELECT id AS nutzer_id, score, (SELECT count(*) FROM edges WHERE receiver = id) AS likes_received
FROM scores
WHERE iteration = 10
