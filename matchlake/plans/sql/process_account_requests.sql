WITH requests AS (
    SELECT *, lower(nullif(trim(friend_email, ${white_space}), '')) AS friend_key FROM (${distinct_requests})
), erasures AS (
    SELECT email_key, min(request_id) AS erased_by FROM requests WHERE kind = 'erase' GROUP BY email_key
), directory AS (
    FROM (${user_directory}) LEFT JOIN erasures USING (email_key)
), alone AS (
    SELECT request_id, kind, is_profile,
        if(request_id > own.erased_by, NULL, own.id) AS asking,
        if(request_id > other.erased_by, NULL, other.id) AS asked,
        CASE
            WHEN coalesce(kind, '') NOT IN ('friend', 'picture', 'rectify', 'erase', 'export') THEN 'unknown_kind'
            WHEN asking IS NULL OR kind = 'friend' AND asked IS NULL THEN 'unknown_user'
            WHEN kind = 'friend' AND (asking = asked OR length(friend_status) > 100)
                OR kind = 'picture' AND picture_bytes IS NULL AND picture_link IS NULL
                OR kind = 'rectify' AND (
                    length(trim(correction.telefonnummer, ${white_space})) > 30
                    OR length(trim(correction.plz, ${white_space})) > 10
                    OR list_max([length(trim(text, ${white_space})) FOR text IN [
                        correction.nachname, correction.vorname, correction.strasse, correction.hausnummer,
                        correction.ort, correction.geschlecht
                    ]]) > 100
                )
                THEN 'quarantined'
        END AS fault
    FROM requests r
    LEFT JOIN directory own ON own.email_key = r.email_key
    LEFT JOIN directory other ON other.email_key = r.friend_key
), judged AS (
    SELECT request_id, kind, asking, coalesce(fault, CASE
        WHEN kind = 'picture' AND is_profile AND (
            request_id > min(request_id) OVER (PARTITION BY kind, fault, is_profile, asking)
            OR EXISTS (FROM stored_pictures WHERE ist_profilbild AND nutzer_id = asking)
        ) THEN 'quarantined'
        WHEN kind = 'friend' AND (
            request_id > min(request_id) OVER (PARTITION BY kind, fault, least(asking, asked), greatest(asking, asked))
            OR EXISTS (FROM stored_friendships WHERE list_sort([nutzer_id_1, nutzer_id_2]) = list_sort([asking, asked]))
        ) THEN 'duplicate'
        ELSE 'done'
    END) AS outcome
    FROM alone
), erased AS (
    SELECT id, erased_by FROM (${keyed_users}) JOIN erasures USING (email_key)
), all_rows (one, other, deleted) AS (
    SELECT id, NULL::BIGINT, true FROM nutzer
    UNION ALL SELECT nutzer_id, NULL, true FROM interessiert_an
    UNION ALL SELECT nutzer_id, NULL, true FROM nutzer_hobby
    UNION ALL SELECT nutzer_id, NULL, true FROM nutzer_hobby_praeferenz
    UNION ALL SELECT nutzer_id, NULL, true FROM stored_pictures
    UNION ALL SELECT nutzer_id_1, nutzer_id_2, true FROM stored_friendships
    UNION ALL SELECT liker_id, liked_nutzer_id, true FROM likes
    UNION ALL SELECT sending_nutzer_id, receiving_nutzer_id, false FROM messages
    UNION ALL
    SELECT asking, if(kind = 'friend', asked, NULL), true
    FROM alone NATURAL JOIN judged WHERE outcome = 'done' AND kind IN ('friend', 'picture')
), causes AS (
    SELECT unnest(if(deleted, [least(a.erased_by, b.erased_by)], list_distinct([a.erased_by, b.erased_by]))) AS cause
    FROM all_rows LEFT JOIN erased a ON a.id = one LEFT JOIN erased b ON b.id = other
)
SELECT request_id, asking AS nutzer_id, outcome, CASE
    WHEN outcome <> 'done' OR kind = 'export' THEN 0
    WHEN kind = 'erase' THEN (SELECT count(*) FROM causes WHERE cause = request_id)
    ELSE 1
END AS rows_touched
FROM judged
