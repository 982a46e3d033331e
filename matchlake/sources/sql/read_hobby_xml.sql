SELECT
    seq, readable, email, nachname, vorname,
    len(hobbies)::INTEGER AS hobby_count,
    nullif(array_to_string(hobbies, '|'), '') AS hobbies
FROM (${hobby_records})
