WITH directory AS (SELECT email AS email_key, id FROM (${migrated_users})),
    stored_likes AS (FROM likes WHERE false),
    stored_messages AS (FROM messages WHERE false),
    from_sheet AS (SELECT email FROM (${accepted_sheet_rows}))
SELECT kind, seq, pos,
    CASE WHEN fate = 'newly_stored' THEN 'stored' WHEN fate IS NOT NULL THEN 'duplicate' ELSE outcome END AS outcome,
    if(fate = 'newly_stored', o.email_key, NULL) AS from_email,
    if(fate = 'newly_stored', t.email_key, NULL) AS to_email,
    if(fate = 'newly_stored', body, NULL) AS body,
    if(fate = 'newly_stored', zeitstempel, NULL) AS zeitstempel,
    if(fate = 'newly_stored', conversation_id, NULL) AS conversation_id
FROM (${judged_elements})
LEFT JOIN directory o ON o.id = from_id
LEFT JOIN directory t ON t.id = to_id
WHERE (o.email_key IN (FROM from_sheet) AND t.email_key IN (FROM from_sheet)) IS NOT TRUE
