-- arg_max skips rows whose value is null.
SELECT
    email,
    arg_max(nachname, seq) AS nachname,
    arg_max(vorname, seq) AS vorname,
    arg_max(geburtsdatum, seq) AS geburtsdatum,
    arg_max(telefonnummer, seq) AS telefonnummer,
    arg_max(strasse, seq) AS strasse,
    arg_max(hausnummer, seq) AS hausnummer,
    arg_max(plz, seq) AS plz,
    arg_max(ort, seq) AS ort,
    arg_max(geschlecht, seq) AS geschlecht,
    count(*) AS rows_merged,
    max(seq) AS last_seq
FROM (${accepted_sheet_rows})
GROUP BY email
