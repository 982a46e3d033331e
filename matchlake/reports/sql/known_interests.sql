SELECT nutzer.id, email, geschlechtsidentitaet AS label
FROM nutzer
JOIN interessiert_an ON nutzer_id = nutzer.id
JOIN geschlecht ON geschlecht.id = interesse
