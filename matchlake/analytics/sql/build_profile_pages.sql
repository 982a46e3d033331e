WITH pictures AS (
    SELECT id, nutzer_id, min(id) FILTER (ist_profilbild) OVER (PARTITION BY nutzer_id) AS portrait
    FROM stored_pictures WHERE bild_in_bytes IS NOT NULL OR link IS NOT NULL
), friends AS (
    SELECT DISTINCT unnest([nutzer_id_1, nutzer_id_2]) AS nutzer_id, unnest([nutzer_id_2, nutzer_id_1]) AS friend
    FROM stored_friendships WHERE zustand = 'accepted' AND nutzer_id_1 <> nutzer_id_2
), own AS (
    SELECT DISTINCT nutzer_id, hobby_name FROM nutzer_hobby JOIN hobby ON id = hobby_id
), rated AS (
    SELECT DISTINCT nutzer_id, hobby_name, praeferenz FROM nutzer_hobby_praeferenz JOIN hobby ON id = hobby_id
)
SELECT u.id AS nutzer_id, vorname, ort,
    (SELECT min(portrait) FROM pictures p WHERE p.nutzer_id = u.id) AS profile_picture_id,
    (
        SELECT string_agg(p.id, '|' ORDER BY p.id) FROM pictures p
        WHERE p.nutzer_id = u.id AND p.id IS DISTINCT FROM portrait
    ) AS photo_ids,
    (
        SELECT string_agg(friend, '|' ORDER BY friend) FROM friends f
        WHERE f.nutzer_id = u.id AND friend IN (SELECT id FROM nutzer)
    ) AS friend_ids,
    (SELECT string_agg(hobby_name, '|' ORDER BY hobby_name) FROM own o WHERE o.nutzer_id = u.id) AS hobbies,
    (
        SELECT string_agg(hobby_name, '|' ORDER BY praeferenz DESC, hobby_name) FROM rated r
        WHERE r.nutzer_id = u.id AND praeferenz BETWEEN 1 AND 100
    ) AS liked_hobbies,
    (
        SELECT string_agg(hobby_name, '|' ORDER BY praeferenz, hobby_name) FROM rated r
        WHERE r.nutzer_id = u.id AND praeferenz BETWEEN -100 AND -1
    ) AS disliked_hobbies
FROM nutzer u
