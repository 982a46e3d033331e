WITH mentions (place, seq, written) AS (
    SELECT 'sheet', seq, email FROM profile_sheet
    UNION ALL SELECT 'xml', seq, email FROM (${hobby_records})
    UNION ALL SELECT 'docs', seq, doc._id FROM (${user_documents})
    UNION ALL SELECT 'target', seq, target_email FROM (${unnest_activity})
    UNION ALL SELECT 'stored', id, email FROM nutzer
)
SELECT place, seq, lower(nullif(trim(written, ${white_space}), '')) AS email FROM mentions WHERE email IS NOT NULL
