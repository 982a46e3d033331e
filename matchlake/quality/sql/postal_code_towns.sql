WITH towns AS (
    SELECT plz, ort, count(*) AS users FROM nutzer WHERE plz IS NOT NULL AND ort IS NOT NULL GROUP BY ALL
)
SELECT
    plz,
    first(ort ORDER BY users DESC, ort) AS ort,
    max(users) AS agreeing_rows,
    (sum(users) - max(users))::BIGINT AS deviating_rows
FROM towns
GROUP BY plz
