SELECT
    email,
    count(*) FILTER (place = 'sheet') AS sheet_rows,
    count(*) FILTER (place = 'xml') AS xml_records,
    count(*) FILTER (place = 'docs') AS owned_docs,
    count(*) FILTER (place = 'target') AS times_targeted,
    count(*) FILTER (place = 'stored') AS stored_users,
    CASE
        WHEN stored_users > 0 THEN 'stored' WHEN sheet_rows > 0 THEN 'sheet' WHEN xml_records > 0 THEN 'xml'
        ELSE 'activity_only'
    END AS origin
FROM (${email_mentions})
GROUP BY email
