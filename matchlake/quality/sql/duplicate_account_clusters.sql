WITH RECURSIVE keys AS (
    SELECT id, unnest([
        'email:' || lower(nullif(trim(email, ${white_space}), '')),
        CASE WHEN regexp_matches(nullif(trim(telefonnummer, ${white_space}), ''), '[^0]')
            THEN 'phone:' || lower(nullif(trim(telefonnummer, ${white_space}), ''))
        END,
        'person:' || hex(lower(nullif(trim(nachname, ${white_space}), '')))
            || ':' || hex(lower(nullif(trim(vorname, ${white_space}), ''))) || ':' || geburtsdatum
    ]) AS value
    FROM nutzer
), reached (id, other) AS (
    SELECT id, id FROM nutzer
    UNION
    SELECT r.id, b.id FROM reached r JOIN keys a ON a.id = r.other JOIN keys b USING (value)
)
SELECT id AS nutzer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached GROUP BY id HAVING cluster_size > 1
