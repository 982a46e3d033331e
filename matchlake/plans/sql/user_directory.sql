SELECT email_key, min(id) AS id, arg_min(email, id) AS stored_email
FROM (${keyed_users})
WHERE email_key IS NOT NULL
GROUP BY email_key
