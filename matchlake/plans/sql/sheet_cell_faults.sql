-- The rules that a sheet row can break outside its ratings.
WITH sheet AS (${cleaned_sheet})
SELECT seq, 'missing_email' AS rule FROM sheet WHERE email IS NULL
UNION ALL
SELECT seq, 'too_long' FROM sheet
WHERE length(email) > 320
    OR length(telefonnummer) > 30
    OR list_max([length(x) FOR x IN [nachname, vorname, strasse, hausnummer, ort, geschlecht, interest_1,
        interest_2]]) > 100
