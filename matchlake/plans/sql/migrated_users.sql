-- The sheet's users get the first ids, then those known only from the XML, each in e-mail order.
WITH renamed AS (
    SELECT email, arg_max(nachname, seq) AS nachname, arg_max(vorname, seq) AS vorname,
        flatten(list(hobbies)) AS hobbies
    FROM (${accepted_hobby_records})
    GROUP BY email
)
SELECT
    email,
    row_number() OVER (ORDER BY p.email IS NULL, email) AS id,
    coalesce(x.nachname, p.nachname) AS nachname,
    coalesce(x.vorname, p.vorname) AS vorname,
    geburtsdatum, telefonnummer, strasse, hausnummer, plz, ort, geschlecht,
    coalesce(len(list_distinct(x.hobbies)), 0) AS hobby_count
FROM (${merged_profiles}) p
FULL JOIN renamed x USING (email)
