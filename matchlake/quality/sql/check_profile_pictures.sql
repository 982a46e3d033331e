SELECT
    email_key AS email,
    count(*) FILTER (is_profile) AS profile_pictures,
    count(*) - profile_pictures AS other_pictures,
    min(request_id) FILTER (is_profile) AS first_request_id
FROM (${distinct_requests})
WHERE kind = 'picture' AND email_key IS NOT NULL
GROUP BY email_key
HAVING profile_pictures > 1
