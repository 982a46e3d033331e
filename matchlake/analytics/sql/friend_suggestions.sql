WITH known AS (${friendships_both_ways}), friends AS (SELECT * FROM known WHERE zustand = 'accepted')
SELECT
    a.one AS nutzer_id,
    (row_number() OVER (PARTITION BY a.one ORDER BY count(*) DESC, b.other))::INTEGER AS place,
    b.other AS candidate_id,
    count(*) AS common_friends
FROM friends a
JOIN friends b ON b.one = a.other AND b.other <> a.one
ANTI JOIN known k ON k.one = a.one AND k.other = b.other
GROUP BY a.one, b.other
QUALIFY place <= 3
