SELECT messages.id, author.email AS sender, addressee.email AS receiver, content, zeitstempel
FROM (${find_users}) author
JOIN messages ON sending_nutzer_id = author.id
JOIN nutzer addressee ON addressee.id = receiving_nutzer_id
