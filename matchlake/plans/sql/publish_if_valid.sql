WITH genders AS (
    SELECT min(id) AS id FROM geschlecht WHERE length(geschlechtsidentitaet) <= 100 GROUP BY geschlechtsidentitaet
), hobbies AS (
    SELECT min(id) AS id FROM hobby WHERE length(hobby_name) <= 100 GROUP BY hobby_name
), faulty_users AS (
    SELECT row_key FROM (${check_required_values}) WHERE table_name = 'nutzer'
    UNION SELECT row_key FROM (${check_text_lengths}) WHERE table_name = 'nutzer'
), users AS (
    SELECT id FROM (${keyed_users})
    WHERE id::VARCHAR NOT IN (FROM faulty_users)
    QUALIFY email_key IS NULL OR row_number() OVER (PARTITION BY email_key ORDER BY id) = 1
), later_copies AS (
    SELECT row_key FROM (${check_unique_keys}) WHERE rule = 'message_key' AND row_key <> first_row_key
), fates (table_name, kept, cleared) AS (
    SELECT 'geschlecht', id IN (FROM genders), 0 FROM geschlecht
    UNION ALL SELECT 'hobby', id IN (FROM hobbies), 0 FROM hobby
    UNION ALL SELECT 'nutzer', id IN (FROM users),
        (geschlecht_id IS NOT NULL AND geschlecht_id NOT IN (FROM genders))::INT
    FROM nutzer
    UNION ALL SELECT 'interessiert_an',
        nutzer_id IN (FROM users) AND interesse IN (FROM genders)
        AND row_number() OVER (PARTITION BY nutzer_id, interesse) = 1, 0
    FROM interessiert_an
    UNION ALL SELECT 'nutzer_hobby',
        nutzer_id IN (FROM users) AND hobby_id IN (FROM hobbies)
        AND row_number() OVER (PARTITION BY nutzer_id, hobby_id) = 1, 0
    FROM nutzer_hobby
    UNION ALL SELECT 'nutzer_hobby_praeferenz',
        nutzer_id IN (FROM users) AND hobby_id IN (FROM hobbies) AND (praeferenz BETWEEN -100 AND 100) IS TRUE, 0
    FROM nutzer_hobby_praeferenz
    UNION ALL SELECT 'likes',
        liker_id IN (FROM users) AND liked_nutzer_id IN (FROM users)
        AND liker_id <> liked_nutzer_id AND coalesce(length(zustand), 0) <= 100, 0
    FROM likes
    UNION ALL SELECT 'messages', id::VARCHAR NOT IN (FROM later_copies),
        (sending_nutzer_id IS NOT NULL AND sending_nutzer_id NOT IN (FROM users))::INT
        + (receiving_nutzer_id IS NOT NULL AND receiving_nutzer_id NOT IN (FROM users))::INT
    FROM messages
)
SELECT
    table_name,
    count(kept) AS rows_in,
    count(*) FILTER (NOT kept) AS rows_quarantined,
    count(*) FILTER (kept) AS rows_published,
    coalesce(sum(cleared) FILTER (kept), 0)::BIGINT AS references_cleared,
    EXISTS (FROM fates WHERE NOT kept OR cleared > 0) AS first_offer_refused
FROM (SELECT DISTINCT table_name FROM (${stored_columns}))
LEFT JOIN fates USING (table_name)
GROUP BY table_name
