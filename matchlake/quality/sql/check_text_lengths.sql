SELECT table_name, column_name, row_key, length(value)::INTEGER AS actual_length, CASE
    WHEN column_name = 'email' THEN 320
    WHEN column_name = 'telefonnummer' THEN 30
    WHEN column_name = 'plz' THEN 10
    WHEN column_name IN (
        'nachname', 'vorname', 'strasse', 'hausnummer', 'ort', 'geschlechtsidentitaet', 'hobby_name', 'zustand'
    ) THEN 100
END AS max_length
FROM (${stored_cells})
WHERE actual_length > max_length
