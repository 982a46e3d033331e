WITH directory AS (SELECT email AS email_key, id FROM (${migrated_users})),
    stored_likes AS (FROM likes WHERE false),
    stored_messages AS (FROM messages WHERE false)
SELECT * FROM (${judged_elements}) WHERE fate = 'newly_stored'
