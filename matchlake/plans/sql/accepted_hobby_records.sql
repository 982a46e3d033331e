SELECT * FROM (${hobby_records})
WHERE seq NOT IN (SELECT seq FROM (${quarantine_user_records}) WHERE source = 'hobby_xml')
