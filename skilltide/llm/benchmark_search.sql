WITH frequencies AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (
        SELECT doc_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM documents
    )
    GROUP BY ALL
),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
totals AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM frequencies
),
norms AS (
    SELECT doc_id, 50 + (50 * sum(tf) * any_value(n_documents)) // any_value(n_terms) AS m FROM frequencies, totals GROUP BY doc_id
),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_documents) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM frequencies, totals
    GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN frequencies USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
