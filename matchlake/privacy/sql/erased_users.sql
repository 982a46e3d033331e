SELECT id, coalesce(min(requested_at), TIMESTAMPTZ '2025-07-01 00:00:00Z') AS erased_at
FROM (${keyed_users})
JOIN (${distinct_requests}) USING (email_key)
WHERE kind = 'erase'
GROUP BY id
