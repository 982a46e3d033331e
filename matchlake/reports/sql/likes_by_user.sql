SELECT giver.email AS liker, receiver.email AS liked, zustand, zeitstempel
FROM (${find_users}) giver
JOIN likes ON liker_id = giver.id
JOIN nutzer receiver ON receiver.id = liked_nutzer_id
