SELECT
    least(sending_nutzer_id, receiving_nutzer_id) AS nutzer_id_1,
    greatest(sending_nutzer_id, receiving_nutzer_id) AS nutzer_id_2,
    conversation_id,
    id,
    zeitstempel,
    sending_nutzer_id AS sender,
    CASE WHEN lag(sender) OVER conversation <> sender
        THEN (epoch_us(zeitstempel) - epoch_us(lag(zeitstempel) OVER conversation)) / 1000000
    END AS delay
FROM messages
WHERE sending_nutzer_id <> receiving_nutzer_id AND zeitstempel IS NOT NULL
WINDOW conversation AS (PARTITION BY nutzer_id_1, nutzer_id_2, conversation_id ORDER BY zeitstempel, id)
