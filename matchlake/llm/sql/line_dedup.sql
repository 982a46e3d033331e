WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), spread AS (
    SELECT bare, bare <> '' AND count(DISTINCT source) >= 5 AS boilerplate FROM lines GROUP BY bare
)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT boilerplate), ''), NULL) AS text,
    count(line) AS n_lines, count(line) FILTER (boilerplate) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN spread USING (bare)
GROUP BY doc_id
