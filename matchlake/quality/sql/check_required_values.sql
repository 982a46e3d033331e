SELECT table_name, column_name, row_key
FROM (${stored_cells})
WHERE value IS NULL AND column_name IN (
    'id', 'nutzer_id', 'interesse', 'hobby_id', 'liker_id', 'liked_nutzer_id',
    'geschlechtsidentitaet', 'hobby_name', 'email', 'updated_at', 'created_at', 'praeferenz'
)
