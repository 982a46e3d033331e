WITH reaches AS (
    SELECT sending_nutzer_id AS sender_id, zeitstempel, count(DISTINCT receiving_nutzer_id) OVER (
        PARTITION BY sending_nutzer_id ORDER BY epoch_us(zeitstempel) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
    ) AS reach
    FROM messages
    WHERE sending_nutzer_id <> receiving_nutzer_id AND zeitstempel IS NOT NULL
)
SELECT
    sender_id,
    max(reach) AS peak_receivers,
    first(zeitstempel ORDER BY reach DESC, zeitstempel) AS peak_at,
    min(zeitstempel) AS first_alert_at
FROM reaches
WHERE reach >= 15
GROUP BY sender_id
