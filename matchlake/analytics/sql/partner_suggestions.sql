WITH seekers AS (
    SELECT DISTINCT id, plz, ort, geschlecht_id, interesse FROM nutzer JOIN interessiert_an ON nutzer_id = id
), pairs AS (
    SELECT a.id AS one, b.id AS other
    FROM seekers a
    JOIN seekers b ON a.plz = b.plz AND a.ort = b.ort AND a.interesse = b.geschlecht_id
        AND b.interesse = a.geschlecht_id
    WHERE a.id <> b.id
), scores AS (
    SELECT one, other, coalesce(sum(praeferenz), 0)::BIGINT AS score
    FROM pairs
    LEFT JOIN (SELECT DISTINCT * FROM nutzer_hobby) h ON h.nutzer_id = other
    LEFT JOIN nutzer_hobby_praeferenz p ON p.nutzer_id = one AND p.hobby_id = h.hobby_id AND praeferenz BETWEEN -100
        AND 100
    GROUP BY ALL
)
SELECT
    a.one AS nutzer_id,
    (row_number() OVER (PARTITION BY a.one ORDER BY a.score + b.score DESC, a.other))::INTEGER AS place,
    a.other AS candidate_id,
    a.score AS own_score,
    b.score AS their_score
FROM scores a
JOIN scores b ON b.one = a.other AND b.other = a.one
ANTI JOIN likes ON liker_id = a.one AND liked_nutzer_id = a.other
QUALIFY place <= 5
