SELECT (SELECT geschlechtsidentitaet FROM geschlecht WHERE id = geschlecht_id) AS geschlechtsidentitaet,
    count(*) AS user_count
FROM nutzer
GROUP BY 1
