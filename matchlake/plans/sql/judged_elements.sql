-- Each like and message with its fate, given the views "directory", "stored_likes" and "stored_messages".
WITH resolved AS (
    SELECT e.*, o.id AS from_id, t.id AS to_id, CASE
        WHEN o.id IS NULL THEN 'unknown_owner'
        WHEN t.id IS NULL THEN 'unknown_target'
        WHEN bad_time OR kind = 'like' AND (o.id = t.id OR length(body) > 100) THEN 'quarantined'
        ELSE 'attempted'
    END AS outcome
    FROM (${unnest_activity}) e
    LEFT JOIN directory o ON o.email_key = lower(nullif(trim(owner_email, ${white_space}), ''))
    LEFT JOIN directory t ON t.email_key = lower(nullif(trim(target_email, ${white_space}), ''))
)
SELECT *, CASE
    WHEN outcome <> 'attempted' THEN NULL
    WHEN kind = 'message' AND (zeitstempel IS NULL OR conversation_id IS NULL) THEN 'newly_stored'
    WHEN kind = 'like' AND EXISTS (FROM stored_likes WHERE liker_id = from_id AND liked_nutzer_id = to_id)
        THEN 'already_stored'
    WHEN kind = 'message' AND EXISTS (
        FROM stored_messages m
        WHERE m.sending_nutzer_id = from_id AND m.receiving_nutzer_id = to_id
            AND m.conversation_id = r.conversation_id AND m.zeitstempel = r.zeitstempel
    ) THEN 'already_stored'
    WHEN row_number() OVER same_key > 1 THEN 'repeated'
    ELSE 'newly_stored'
END AS fate
FROM resolved r
WINDOW same_key AS (
    PARTITION BY outcome, kind, from_id, to_id, conversation_id, if(kind = 'message', zeitstempel, NULL)
    ORDER BY seq, pos
)
