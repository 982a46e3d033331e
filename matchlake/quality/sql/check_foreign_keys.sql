WITH pointers AS (
    SELECT table_name, column_name, row_key, try_cast(value AS BIGINT) AS missing_id FROM (${stored_cells})
)
SELECT * FROM pointers
WHERE missing_id IS NOT NULL AND CASE
    WHEN column_name IN ('geschlecht_id', 'interesse') THEN missing_id NOT IN (SELECT id FROM geschlecht)
    WHEN column_name = 'hobby_id' THEN missing_id NOT IN (SELECT id FROM hobby)
    WHEN column_name = 'liker_id' OR column_name LIKE '%nutzer_id' THEN missing_id NOT IN (SELECT id FROM nutzer)
END
