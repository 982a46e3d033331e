WITH documents AS (
    SELECT *, [${time_of_text} FOR text IN [doc.createdAt, doc.updatedAt]] AS times FROM (${user_documents})
)
SELECT
    seq, readable, doc._id AS owner_email, doc.name AS name, doc.phone AS phone,
    coalesce(len(doc.friends), 0)::INTEGER AS friend_count,
    coalesce(len(doc.likes), 0)::INTEGER AS like_count,
    coalesce(len(doc.messages), 0)::INTEGER AS message_count,
    times[1] AS created_at,
    times[2] AS updated_at
FROM documents
