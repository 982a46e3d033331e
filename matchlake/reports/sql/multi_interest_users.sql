SELECT id, email, count(*) AS interessen_anzahl,
    array_to_string(list_sort(list(DISTINCT label)), ', ') AS interessen_liste
FROM (SELECT DISTINCT * FROM (${known_interests}))
GROUP BY ALL
HAVING count(*) > 1
ORDER BY count(*) DESC, email
