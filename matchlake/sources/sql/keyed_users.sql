SELECT *, lower(nullif(trim(email, ${white_space}), '')) AS email_key FROM nutzer
