WITH elements AS (${elements_against_stored})
SELECT DISTINCT kind, seq, 0 AS pos, owner_email AS email, if(kind = 'like', 'liker fehlt', 'sender fehlt') AS reason
FROM elements
WHERE outcome = 'unknown_owner'
UNION ALL
SELECT kind, seq, pos, target_email, if(kind = 'like', 'liked fehlt', 'empfänger fehlt')
FROM elements
WHERE outcome = 'unknown_target'
