WITH corrections AS (
    SELECT
        d.id,
        row_number() OVER (ORDER BY requested_at NULLS FIRST, request_id) AS place,
        nullif(trim(correction.nachname, ${white_space}), '') AS nachname,
        nullif(trim(correction.vorname, ${white_space}), '') AS vorname,
        correction.geburtsdatum AS geburtsdatum,
        nullif(trim(correction.telefonnummer, ${white_space}), '') AS telefonnummer,
        nullif(trim(correction.strasse, ${white_space}), '') AS strasse,
        nullif(trim(correction.hausnummer, ${white_space}), '') AS hausnummer,
        nullif(trim(correction.plz, ${white_space}), '') AS plz,
        nullif(trim(correction.ort, ${white_space}), '') AS ort,
        nullif(trim(correction.geschlecht, ${white_space}), '') AS label
    FROM (${distinct_requests})
    JOIN (${user_directory}) d USING (email_key)
    WHERE kind = 'rectify'
), accepted AS (
    SELECT *, (SELECT min(g.id) FROM geschlecht g WHERE geschlechtsidentitaet = label) AS geschlecht_id
    FROM corrections
    WHERE (
        length(telefonnummer) > 30
        OR length(plz) > 10
        OR list_max([length(x) FOR x IN [nachname, vorname, strasse, hausnummer, ort, label]]) > 100
    ) IS NOT TRUE
)
SELECT
    id,
    coalesce(arg_max(c.nachname, place), min(n.nachname)) AS nachname,
    coalesce(arg_max(c.vorname, place), min(n.vorname)) AS vorname,
    coalesce(arg_max(c.geburtsdatum, place), min(n.geburtsdatum)) AS geburtsdatum,
    coalesce(arg_max(c.telefonnummer, place), min(n.telefonnummer)) AS telefonnummer,
    coalesce(arg_max(c.strasse, place), min(n.strasse)) AS strasse,
    coalesce(arg_max(c.hausnummer, place), min(n.hausnummer)) AS hausnummer,
    coalesce(arg_max(c.plz, place), min(n.plz)) AS plz,
    coalesce(arg_max(c.ort, place), min(n.ort)) AS ort,
    coalesce(arg_max(c.geschlecht_id, place), min(n.geschlecht_id)) AS geschlecht_id,
    count(*) AS requests_applied
FROM accepted c
JOIN nutzer n USING (id)
GROUP BY id
