WITH records AS (
    SELECT 'sheet' AS source, seq, email, nachname, vorname, telefonnummer FROM (${clean_contact_fields})
    UNION ALL
    SELECT 'xml', seq, email, nachname, vorname, NULL FROM (${hobby_records})
    UNION ALL
    SELECT
        'docs',
        seq,
        lower(nullif(trim(doc._id, ${white_space}), '')),
        nullif(trim(string_split(doc.name, ',')[1], ${white_space}), ''),
        nullif(trim(string_split(doc.name, ',')[2], ${white_space}), ''),
        nullif(regexp_replace(doc.phone, '\P{Nd}', '', 'g'), '')
    FROM (${user_documents})
)
SELECT
    email,
    field,
    arg_max(value, seq) FILTER (source = 'sheet') AS sheet_value,
    arg_max(value, seq) FILTER (source = 'xml') AS xml_value,
    arg_max(value, seq) FILTER (source = 'docs') AS doc_value
FROM records UNPIVOT (value FOR field IN (nachname, vorname, telefonnummer))
WHERE email IS NOT NULL
GROUP BY email, field
HAVING sheet_value <> xml_value OR sheet_value <> doc_value OR xml_value <> doc_value
