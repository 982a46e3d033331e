SELECT
    (SELECT count(*) FROM nutzer) AS user_count,
    (SELECT count(*) FROM hobby) AS hobby_count,
    (SELECT count(*) FROM likes) AS like_count,
    (SELECT count(*) FROM messages) AS message_count,
    if(
        count(DISTINCT (nutzer_id, interesse)) > count(DISTINCT nutzer_id),
        'OK: Mehrfach-Interessen vorhanden',
        'WARN: Keine Person mit mehreren Interessen gefunden'
    ) AS multi_interessen_ok,
    if(
        count(DISTINCT (nutzer_id, interesse)) = count(*),
        'OK',
        'FEHLER: Duplikate in interessiert_an (gleiche Person/Geschlecht mehrfach)'
    ) AS keine_duplikate_ok,
    if(
        (SELECT count(*) FROM nutzer ANTI JOIN interessiert_an ON nutzer_id = id) = 0,
        'OK',
        'WARN: Es gibt Nutzer ohne Eintrag in interessiert_an'
    ) AS abdeckung_ok
FROM interessiert_an
