WITH ratings AS (${parse_hobby_ratings}), records AS (${hobby_records})
SELECT 'profile_sheet' AS source, seq, rule FROM (${sheet_cell_faults})
UNION SELECT 'profile_sheet', seq, 'too_long' FROM ratings WHERE length(hobby_name) > 100
UNION SELECT 'profile_sheet', seq, 'bad_weight' FROM ratings WHERE weight IS NULL OR weight > 100
UNION SELECT 'hobby_xml', seq, 'unreadable' FROM records WHERE NOT readable
UNION SELECT 'hobby_xml', seq, 'missing_email' FROM records WHERE readable AND email IS NULL
UNION SELECT 'hobby_xml', seq, 'too_long' FROM records
WHERE length(email) > 320 OR list_max([length(x) FOR x IN [nachname, vorname] || hobbies]) > 100
