SELECT
    seq,
    lower(nullif(trim(email, ${white_space}), '')) AS email,
    nullif(trim(string_split(name, ',')[1], ${white_space}), '') AS nachname,
    nullif(trim(string_split(name, ',')[2], ${white_space}), '') AS vorname,
    nullif(regexp_replace(phone, '\P{Nd}', '', 'g'), '') AS telefonnummer,
    CASE WHEN regexp_full_match(birthdate, '\d{1,2}\.\d{1,2}\.\d{4}') AND birthdate NOT LIKE '%0000'
        THEN try_strptime(birthdate, '%d.%m.%Y')::DATE
    END AS geburtsdatum
FROM profile_sheet
