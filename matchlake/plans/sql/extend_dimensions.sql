WITH sheet AS (${accepted_sheet_rows}), mentions AS (
    SELECT 'geschlecht' AS dimension, unnest([geschlecht, interest_1, interest_2]) AS label, NULL::BIGINT AS id
    FROM sheet
    UNION ALL SELECT 'hobby', hobby_name, NULL FROM (${parse_hobby_ratings}) JOIN sheet USING (seq)
    UNION ALL SELECT 'hobby', unnest(hobbies), NULL FROM (${accepted_hobby_records})
    UNION ALL SELECT 'geschlecht', geschlechtsidentitaet, id FROM geschlecht
    UNION ALL SELECT 'hobby', hobby_name, id FROM hobby
), names AS (
    SELECT dimension, label, min(id) AS stored_id, max(id) AS last_id, count(*) - count(id) AS mentions
    FROM mentions
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT
    dimension,
    label,
    coalesce(
        stored_id,
        greatest(max(last_id) OVER (PARTITION BY dimension), 0)
        + row_number() OVER (PARTITION BY dimension, stored_id ORDER BY label)
    ) AS id,
    stored_id,
    mentions
FROM names
