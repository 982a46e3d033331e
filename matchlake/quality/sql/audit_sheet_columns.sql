WITH cells AS (
    SELECT *, nullif(trim(cell, ${white_space}), '') AS stripped
    FROM profile_sheet
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (name, address, phone, hobbies, email, gender, interest, birthdate))
)
SELECT
    column_name,
    count(seq) AS row_count,
    count(seq) - count(cell) AS null_cells,
    count(cell) - count(stripped) AS blank_cells,
    count(*) FILTER (stripped <> cell) AS padded_cells,
    count(*) FILTER (len([x FOR x IN regexp_split_to_array(cell, '[,;]') IF trim(x, ${white_space}) <> '']) > 1)
        AS list_cells,
    count(DISTINCT cell) FILTER (stripped IS NOT NULL) AS distinct_values,
    (max(length(cell)) FILTER (stripped IS NOT NULL))::INTEGER AS max_length
FROM unnest(['name', 'address', 'phone', 'hobbies', 'email', 'gender', 'interest', 'birthdate']) AS names (column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
