WITH directory AS (${user_directory}), stored_likes AS (FROM likes), stored_messages AS (FROM messages)
SELECT * FROM (${judged_elements})
