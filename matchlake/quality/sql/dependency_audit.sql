WITH names AS (
    SELECT unnest([
        'nachname', 'vorname', 'geburtsdatum', 'telefonnummer', 'strasse', 'hausnummer', 'plz', 'ort', 'geschlecht_id'
    ]) AS name
), cells AS (
    SELECT * FROM (${stored_cells}) WHERE table_name = 'nutzer' AND value IS NOT NULL AND column_name IN (FROM names)
), together AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.value, count(*) AS n
    FROM cells a JOIN cells b USING (row_key)
    GROUP BY a.column_name, b.column_name, a.value, b.value
), by_value AS (
    SELECT determinant, dependent, value, sum(n) AS size, count(*) AS variants, max(n) AS most
    FROM together GROUP BY ALL
)
SELECT
    a.name AS determinant,
    b.name AS dependent,
    coalesce(sum(size), 0)::BIGINT AS rows_compared,
    count(value) AS value_groups,
    count(*) FILTER (variants > 1) AS violating_groups,
    coalesce(sum(size - most), 0)::BIGINT AS rows_to_remove,
    violating_groups = 0 AS holds
FROM names a
JOIN names b ON a.name <> b.name
LEFT JOIN by_value v ON v.determinant = a.name AND v.dependent = b.name
GROUP BY a.name, b.name
