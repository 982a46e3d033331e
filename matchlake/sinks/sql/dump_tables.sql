SELECT
    table_name,
    column_name,
    count(row_key) AS row_count,
    count(row_key) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(length(value)), 0)::BIGINT END AS total_chars
FROM (${stored_columns})
LEFT JOIN (${stored_cells}) USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
