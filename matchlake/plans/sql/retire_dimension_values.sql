WITH genders AS (
    SELECT id FROM geschlecht WHERE geschlechtsidentitaet NOT IN ('männlich', 'weiblich', 'nonbinary')
), hobbies AS (
    SELECT id FROM hobby WHERE hobby_name LIKE '% sammeln' OR hobby_name LIKE '% bauen'
)
SELECT 'geschlecht' AS table_name, id::VARCHAR AS row_key, 'deleted' AS action FROM genders
UNION ALL SELECT 'hobby', id::VARCHAR, 'deleted' FROM hobbies
UNION ALL SELECT 'nutzer', id::VARCHAR, 'set_null' FROM nutzer WHERE geschlecht_id IN (FROM genders)
UNION ALL
SELECT 'interessiert_an', nutzer_id || ':' || interesse, 'deleted'
FROM interessiert_an WHERE interesse IN (FROM genders)
UNION ALL
SELECT 'nutzer_hobby', nutzer_id || ':' || hobby_id, 'deleted' FROM nutzer_hobby WHERE hobby_id IN (FROM hobbies)
UNION ALL
SELECT 'nutzer_hobby_praeferenz', nutzer_id || ':' || hobby_id, 'deleted'
FROM nutzer_hobby_praeferenz
WHERE hobby_id IN (FROM hobbies)
