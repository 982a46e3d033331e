SELECT * FROM nutzer WHERE lower(email) LIKE 'jör%@%'
