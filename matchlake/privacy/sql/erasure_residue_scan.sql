WITH documents AS (${user_documents}), mentions (source, seq, role, email) AS (
    SELECT 'profile_sheet', seq, 'owner', email FROM profile_sheet
    UNION ALL SELECT 'hobby_xml', seq, 'owner', email FROM (${hobby_records})
    UNION ALL SELECT 'activity_docs', seq, 'owner', doc._id FROM documents
    UNION ALL SELECT 'activity_docs', seq, 'friend', unnest(doc.friends) FROM documents
    UNION ALL SELECT 'activity_docs', seq, if(kind = 'like', 'liked', 'receiver'), target_email
    FROM (${unnest_activity})
), asked AS (
    SELECT email_key, min(request_id) AS request_id FROM (${distinct_requests}) WHERE kind = 'erase' GROUP BY email_key
)
SELECT source, seq, role, request_id, count(*) AS mentions
FROM mentions
JOIN asked ON email_key = lower(nullif(trim(email, ${white_space}), ''))
GROUP BY ALL
