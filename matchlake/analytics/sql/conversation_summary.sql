SELECT
    nutzer_id_1, nutzer_id_2, conversation_id,
    count(*) FILTER (sender = nutzer_id_1) AS sent_by_1,
    count(*) FILTER (sender = nutzer_id_2) AS sent_by_2,
    first(sender ORDER BY zeitstempel, id) AS opened_by,
    min(zeitstempel) AS first_at,
    max(zeitstempel) AS last_at,
    count(delay) AS replies,
    avg(delay) AS mean_reply_seconds
FROM (${reply_delays})
GROUP BY nutzer_id_1, nutzer_id_2, conversation_id
