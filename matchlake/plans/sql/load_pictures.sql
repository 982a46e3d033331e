WITH stored AS (
    SELECT r.*, d.id AS nutzer_id
    FROM (${distinct_requests}) r
    JOIN (${user_directory}) d USING (email_key)
    WHERE kind = 'picture' AND (picture_bytes IS NOT NULL OR picture_link IS NOT NULL)
    QUALIFY is_profile IS NOT TRUE OR row_number() OVER (PARTITION BY d.id, is_profile ORDER BY request_id) = 1
)
SELECT
    request_id, row_number() OVER (ORDER BY request_id) AS id, nutzer_id, is_profile IS TRUE AS ist_profilbild,
    picture_link AS link, octet_length(picture_bytes) AS byte_count, sha256(picture_bytes) AS sha256
FROM stored
