SELECT
    a.liker_id AS nutzer_id_1,
    b.liker_id AS nutzer_id_2,
    a.zustand AS zustand_1,
    b.zustand AS zustand_2,
    CASE WHEN a.zeitstempel >= b.zeitstempel THEN a.zeitstempel
        WHEN a.zeitstempel < b.zeitstempel THEN b.zeitstempel END
        AS matched_at,
    abs(epoch_us(a.zeitstempel) - epoch_us(b.zeitstempel)) // 1000000 AS wait_seconds,
    CASE WHEN a.zeitstempel < b.zeitstempel THEN a.liker_id WHEN a.zeitstempel > b.zeitstempel THEN b.liker_id END
        AS first_liker_id
FROM likes a
JOIN likes b ON b.liker_id = a.liked_nutzer_id AND b.liked_nutzer_id = a.liker_id
WHERE a.liker_id < b.liker_id AND a.liker_id IN (SELECT id FROM nutzer) AND b.liker_id IN (SELECT id FROM nutzer)
