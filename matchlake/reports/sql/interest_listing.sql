SELECT email AS nutzer, label AS interessiert_an FROM (${known_interests}) ORDER BY ALL
