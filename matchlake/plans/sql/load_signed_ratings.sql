WITH tokens AS (${rating_tokens})
SELECT email, hobby_name, weight AS praeferenz, seq
FROM tokens
JOIN (${clean_contact_fields}) USING (seq)
WHERE seq NOT IN (SELECT seq FROM (${sheet_cell_faults}))
    AND seq NOT IN (SELECT seq FROM tokens WHERE length(hobby_name) > 100 OR (weight BETWEEN -100 AND 100) IS NOT TRUE)
QUALIFY row_number() OVER (PARTITION BY email, hobby_name ORDER BY seq, place) = 1
