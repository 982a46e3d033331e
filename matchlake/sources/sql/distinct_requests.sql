SELECT DISTINCT *, lower(nullif(trim(email, ${white_space}), '')) AS email_key,
    lower(nullif(trim(friend_email, ${white_space}), '')) AS friend_key
FROM account_requests
