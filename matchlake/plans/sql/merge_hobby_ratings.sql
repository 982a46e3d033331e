WITH ratings AS (
    SELECT n.email, h.hobby_name, p.praeferenz, false AS is_new, 0 AS seq, 0 AS pos
    FROM nutzer_hobby_praeferenz p
    JOIN nutzer n ON n.id = p.nutzer_id
    JOIN hobby h ON h.id = p.hobby_id
    UNION ALL
    SELECT coalesce(d.stored_email, s.email), r.hobby_name, r.weight, true, seq, r.pos
    FROM (${accepted_sheet_rows}) s
    JOIN (${parse_hobby_ratings}) r USING (seq)
    LEFT JOIN (${user_directory}) d ON d.email_key = s.email
)
SELECT email, hobby_name, praeferenz, is_new
FROM ratings
QUALIFY row_number() OVER (PARTITION BY email, hobby_name ORDER BY is_new, seq, pos) = 1
