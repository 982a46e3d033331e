SELECT DISTINCT email, hobby_name, praeferenz
FROM nutzer_hobby
LEFT JOIN nutzer_hobby_praeferenz USING (nutzer_id, hobby_id)
JOIN (${find_users}) found ON found.id = nutzer_id
JOIN hobby ON hobby.id = hobby_id
