SELECT
    try_cast(row_key AS BIGINT) AS id,
    timezone('UTC', timezone('UTC', erased_at) + INTERVAL 12 MONTH) AS due_at,
    due_at <= TIMESTAMPTZ '2025-07-01 00:00:00Z' AS purged
FROM (${erase_users})
WHERE table_name = 'messages'
