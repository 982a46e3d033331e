SELECT * FROM (SELECT email, (SELECT count(*) FROM nutzer_hobby WHERE nutzer_id = id) AS hobby_count FROM nutzer)
WHERE hobby_count > 0
ORDER BY hobby_count DESC, email
