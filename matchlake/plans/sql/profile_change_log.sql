WITH offered AS (
    UNPIVOT (SELECT * REPLACE (geburtsdatum::VARCHAR AS geburtsdatum) FROM (${accepted_sheet_rows}))
    ON nachname, vorname, geburtsdatum, telefonnummer, strasse, hausnummer, plz, ort, geschlecht
    INTO NAME field VALUE new_value
), held AS (
    UNPIVOT (
        SELECT n.* REPLACE (geburtsdatum::VARCHAR AS geburtsdatum), g.geschlechtsidentitaet AS geschlecht
        FROM nutzer n LEFT JOIN geschlecht g ON g.id = n.geschlecht_id
    )
    ON nachname, vorname, geburtsdatum, telefonnummer, strasse, hausnummer, plz, ort, geschlecht
    INTO NAME field VALUE old_value
), latest AS (
    SELECT d.id, field, arg_max(new_value, seq) AS new_value, max(seq) AS seq
    FROM offered JOIN (${user_directory}) d ON d.email_key = offered.email
    GROUP BY ALL
)
SELECT id AS nutzer_id, field, old_value, new_value, seq
FROM latest
LEFT JOIN held USING (id, field)
WHERE old_value IS DISTINCT FROM new_value
