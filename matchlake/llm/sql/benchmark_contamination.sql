WITH texts AS (
    SELECT doc_id, regexp_extract_all(${ascii_lower_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(${ascii_lower_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT item_id::VARCHAR AS item_id, words[start + 1:start + 10] AS run
    FROM (SELECT *, unnest(range(greatest(len(words) - 9, 1))) AS start FROM items WHERE len(words) > 0)
), slots AS (
    SELECT run, unnest(run) AS word, unnest(range(len(run))) AS slot FROM (SELECT DISTINCT run FROM windows)
), rarest AS (
    SELECT run, word, slot
    FROM slots LEFT JOIN (SELECT word, count(*) AS uses FROM words GROUP BY word) USING (word)
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY coalesce(uses, 0), slot) = 1
), expected AS MATERIALIZED (
    SELECT doc_id, run, place - rarest.slot AS start, slots.slot, slots.word, unnest(range(-2, 3)) AS shift
    FROM rarest JOIN words USING (word) JOIN slots USING (run)
), nearest AS (
    SELECT e.doc_id, run, start, min(abs(shift)) AS shift
    FROM expected e JOIN words w ON w.doc_id = e.doc_id AND w.word = e.word AND place = start + slot + shift
    GROUP BY e.doc_id, run, start, slot
), matches AS (
    SELECT doc_id, run, start, max(shift) = 0 AS exact
    FROM nearest GROUP BY doc_id, run, start HAVING count(*) = len(run)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit
    FROM (SELECT doc_id, unnest(range(start, start + len(run))) AS place FROM matches WHERE exact) GROUP BY doc_id
), matched AS (
    SELECT doc_id, item_id, bool_or(exact) AS exact FROM matches JOIN windows USING (run) GROUP BY doc_id, item_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, count(item_id) FILTER (exact) AS n_items,
    sha256(coalesce(string_agg(item_id, ',' ORDER BY item_id) FILTER (exact), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated, count(item_id) FILTER (NOT exact) AS n_near_items
FROM texts LEFT JOIN hits USING (doc_id) LEFT JOIN matched USING (doc_id)
GROUP BY doc_id, len(words), hits.n_hit
