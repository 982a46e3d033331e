-- DuckDB has no XML parser. Patterns suffice for records without attributes or nesting that are whole or cut off.
WITH records AS (
    SELECT
        seq,
        file_name,
        regexp_replace(regexp_replace(user_xml, '(?s)<!--.*?-->', '', 'g'), '<(\w+)\s*/>', '<\1></\1>', 'g') AS plain,
        coalesce(regexp_full_match(plain, '(?s)\s*<user>.*</user>\s*'), false) AS readable,
        CASE WHEN readable THEN plain ELSE '' END AS xml
    FROM hobby_xml
), fields AS (
    SELECT
        seq,
        [regexp_extract(xml, '(?s)<email>(.*?)</email>', 1), regexp_extract(xml, '(?s)<name>(.*?)</name>', 1)]
        || regexp_extract_all(regexp_extract(xml, '(?s)<hobbies>(.*?)</hobbies>', 1), '(?s)<hobby>(.*?)</hobby>', 1)[:5]
        AS raw
    FROM records
), cells AS (
    SELECT seq, unnest(raw) AS cell, generate_subscripts(raw, 1) AS place FROM fields
), decoded AS (
    SELECT seq, place, array_to_string([
        CASE
            WHEN part LIKE '<![CDATA[%' THEN part[10:-4]
            WHEN part LIKE '&#%' THEN chr(replace(part[3:-2], 'x', '0x')::INTEGER)
            ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''}[part], part)
        END
        FOR part IN regexp_extract_all(cell, '(?s)<!\[CDATA\[.*?\]\]>|&[^;]+;|[^<&]+')
    ], '') AS text
    FROM cells
), texts AS (
    SELECT seq, list(nullif(trim(text, ${white_space}), '') ORDER BY place) AS text FROM decoded GROUP BY seq
)
SELECT
    seq,
    file_name,
    readable,
    lower(text[1]) AS email,
    nullif(trim(string_split(text[2], ',')[1], ${white_space}), '') AS nachname,
    nullif(trim(string_split(text[2], ',')[2], ${white_space}), '') AS vorname,
    [name FOR name IN text[3:] IF name IS NOT NULL] AS hobbies
FROM records
JOIN texts USING (seq)
