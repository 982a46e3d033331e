WITH links AS (
    SELECT n.email, g.geschlechtsidentitaet AS label, false AS is_new
    FROM interessiert_an i
    JOIN nutzer n ON n.id = i.nutzer_id
    JOIN geschlecht g ON g.id = i.interesse
    UNION ALL
    SELECT coalesce(d.stored_email, s.email), unnest([interest_1, interest_2]), true
    FROM (${accepted_sheet_rows}) s
    LEFT JOIN (${user_directory}) d ON d.email_key = s.email
)
SELECT email, label, bool_and(is_new) AS is_new FROM links WHERE label IS NOT NULL GROUP BY ALL
