SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY place))::INTEGER AS pos, hobby_name, weight
FROM (${rating_tokens})
WHERE NOT has_sign
