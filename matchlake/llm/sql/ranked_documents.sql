WITH occurrences AS (
    SELECT doc_id, unnest(regexp_extract_all(${ascii_lower_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM documents
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(${ascii_lower_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM benchmark WHERE item_id IS NOT NULL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, count(*) AS terms FROM occurrences
), postings AS (
    SELECT doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, documents
), norms AS (
    SELECT doc_id, 50 + (50 * count(*) * documents) // terms AS norm
    FROM occurrences, corpus GROUP BY doc_id, documents, terms
), scored AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * norm)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
