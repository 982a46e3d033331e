SELECT * FROM (${cleaned_sheet})
WHERE seq NOT IN (SELECT seq FROM (${quarantine_user_records}) WHERE source = 'profile_sheet')
