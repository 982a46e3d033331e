SELECT table_name, column_name, ordinal_position, data_type
FROM information_schema.columns
WHERE table_name IN (
    'geschlecht', 'hobby', 'nutzer', 'interessiert_an', 'nutzer_hobby', 'nutzer_hobby_praeferenz', 'likes', 'messages'
)
