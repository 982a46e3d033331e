SELECT *
FROM (${clean_contact_fields})
JOIN (${split_addresses}) USING (seq)
JOIN (${normalize_gender_labels}) USING (seq)
