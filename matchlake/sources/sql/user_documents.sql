SELECT
    seq,
    coalesce(json_valid(doc_json) AND regexp_matches(doc_json, '^\s*\{'), false) AS readable,
    json_transform(CASE WHEN readable THEN doc_json END, '{
        "_id": "VARCHAR", "name": "VARCHAR", "phone": "VARCHAR", "createdAt": "VARCHAR", "updatedAt": "VARCHAR",
        "friends": ["VARCHAR"],
        "likes": [{"liked_email": "VARCHAR", "status": "VARCHAR", "timestamp": "VARCHAR"}],
        "messages": [
            {"conversation_id": "BIGINT", "receiver_email": "VARCHAR", "message": "VARCHAR", "timestamp": "VARCHAR"}
        ]
    }') AS doc
FROM activity_docs
