WITH documents AS (${user_documents}), elements AS (
    SELECT
        'like' AS kind, seq, pos, owner_email, e.liked_email AS target_email, e.status AS body,
        e.timestamp AS text, NULL::BIGINT AS conversation_id
    FROM (
        SELECT seq, doc._id AS owner_email, unnest(doc.likes) AS e, generate_subscripts(doc.likes, 1) AS pos
        FROM documents
    )
    UNION ALL
    SELECT 'message', seq, pos, owner, e.receiver_email, e.message, e.timestamp, e.conversation_id
    FROM (
        SELECT seq, doc._id AS owner, unnest(doc.messages) AS e, generate_subscripts(doc.messages, 1) AS pos
        FROM documents
    )
)
SELECT
    kind, seq, pos::INTEGER AS pos, owner_email, target_email, body,
    ${time_of_text} AS zeitstempel,
    conversation_id,
    zeitstempel IS NULL AND coalesce(text, '') <> '' AS bad_time
FROM elements
