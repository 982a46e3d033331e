WITH owned AS (
    SELECT DISTINCT * FROM nutzer_hobby WHERE nutzer_id IN (SELECT id FROM nutzer)
), rated AS (
    SELECT * FROM nutzer_hobby_praeferenz WHERE nutzer_id IN (SELECT id FROM nutzer) AND praeferenz BETWEEN -100 AND 100
)
SELECT
    id AS hobby_id,
    hobby_name,
    (SELECT count(*) FROM owned WHERE owned.hobby_id = id) AS owners,
    count(praeferenz) AS raters,
    count(*) FILTER (praeferenz > 0) AS fans,
    count(*) FILTER (praeferenz < 0) AS critics,
    (SELECT count(*) FROM owned JOIN rated USING (nutzer_id, hobby_id) WHERE owned.hobby_id = id) AS owning_raters,
    avg(praeferenz) AS mean_rating
FROM hobby
LEFT JOIN rated ON rated.hobby_id = id
GROUP BY id, hobby_name
