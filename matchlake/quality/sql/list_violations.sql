SELECT table_name, 'required:' || column_name AS rule, row_key FROM (${check_required_values})
UNION ALL SELECT table_name, 'too_long:' || column_name, row_key FROM (${check_text_lengths})
UNION ALL SELECT table_name, 'dangling:' || column_name, row_key FROM (${check_foreign_keys})
UNION ALL SELECT table_name, rule, row_key FROM (${check_unique_keys})
UNION ALL SELECT table_name, rule, row_key FROM (${check_row_rules}) WHERE table_name <> 'account_requests'
