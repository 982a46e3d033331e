-- Every set of columns is tried, as a bit mask. The columns of the primary key come first and are no dependents.
WITH layouts (table_name, key_columns, names) AS (
    VALUES
        ('nutzer', 0, [
            'nachname', 'vorname', 'geburtsdatum', 'telefonnummer', 'strasse', 'hausnummer', 'plz', 'ort',
            'geschlecht_id', 'updated_at', 'created_at'
        ]),
        ('nutzer_hobby_praeferenz', 2, ['nutzer_id', 'hobby_id', 'praeferenz']),
        ('likes', 2, ['liker_id', 'liked_nutzer_id', 'zustand', 'zeitstempel']),
        ('messages', 0, ['receiving_nutzer_id', 'sending_nutzer_id', 'content', 'zeitstempel', 'conversation_id'])
), contents (table_name, cells) AS (
    SELECT 'nutzer', [
        nachname, vorname, geburtsdatum::TEXT, telefonnummer, strasse, hausnummer, plz, ort,
        geschlecht_id::TEXT, updated_at::TEXT, created_at::TEXT
    ] FROM nutzer
    UNION ALL
    SELECT 'nutzer_hobby_praeferenz', [nutzer_id::TEXT, hobby_id::TEXT, praeferenz::TEXT] FROM nutzer_hobby_praeferenz
    UNION ALL
    SELECT 'likes', [liker_id::TEXT, liked_nutzer_id::TEXT, zustand, zeitstempel::TEXT] FROM likes
    UNION ALL
    SELECT 'messages', [
        receiving_nutzer_id::TEXT, sending_nutzer_id::TEXT, content, zeitstempel::TEXT, conversation_id::TEXT
    ] FROM messages
), column_sets AS MATERIALIZED (
    SELECT *, [place FOR place IN range(1, len(names) + 1) IF (mask >> (place - 1)) % 2 = 1] AS places
    FROM (SELECT *, unnest(range(1, 1 << len(names))) AS mask FROM layouts)
), repeating AS (
    SELECT table_name, mask, cells, list_select(cells, places) AS value_group
    FROM contents JOIN column_sets USING (table_name)
    WHERE list_count(value_group) = len(places)
    QUALIFY count(*) OVER (PARTITION BY table_name, mask, value_group) > 1
), frequencies AS (
    SELECT table_name, mask, place, value_group, value, count(*) AS n
    FROM (SELECT *, unnest(cells) AS value, generate_subscripts(cells, 1) AS place FROM repeating)
    WHERE value IS NOT NULL
    GROUP BY ALL
), measured AS (
    SELECT table_name, mask, place, sum(size - 1)::BIGINT AS repeats, sum(size - usual)::BIGINT AS rows_to_remove
    FROM (SELECT table_name, mask, place, value_group, sum(n) AS size, max(n) AS usual FROM frequencies GROUP BY ALL)
    GROUP BY ALL
), holding AS MATERIALIZED (
    FROM measured JOIN column_sets USING (table_name, mask)
    WHERE place > key_columns AND NOT list_contains(places, place) AND 20 * rows_to_remove <= repeats
        AND repeats > 0 AND 100 * repeats >= (SELECT count(*) FROM contents WHERE table_name = measured.table_name)
), minimal AS (
    FROM holding h WHERE NOT EXISTS (
        FROM holding WHERE table_name = h.table_name AND place = h.place AND mask < h.mask AND (mask & h.mask) = mask
    )
)
SELECT table_name, array_to_string(list_select(names, places), ',') AS determinants, names[place] AS dependent,
    count(*) AS rows_compared, count(*) - any_value(repeats) AS value_groups, rows_to_remove
FROM minimal JOIN contents USING (table_name)
WHERE list_count(list_select(cells, places)) = len(places) AND cells[place] IS NOT NULL
GROUP BY ALL
