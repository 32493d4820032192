-- Scores every document against every item, with no index and no early stop.
WITH texts AS (
    SELECT *, row_number() OVER () AS row_no
    FROM (
        SELECT true AS is_document, doc_id AS id, text FROM documents WHERE doc_id IS NOT NULL
        UNION ALL
        SELECT false, item_id, text FROM benchmark
    )
), counted AS (
    SELECT is_document, row_no, id, term, count(*) AS tf
    FROM (
        SELECT is_document, row_no, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY row_no) AS n, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT row_no) OVER () AS n_docs, sum(tf) OVER () AS n_terms
    FROM counted
    WHERE is_document
), scores AS (
    SELECT item.row_no AS item_no, item.id AS item_id, doc.row_no AS doc_no, doc.id AS doc_id,
           sum(
               item.tf * floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * doc.tf // (1000 * doc.tf + 12 * (100 - 25 + 25 * n * n_docs // n_terms)))
           )::BIGINT AS score
    FROM counted item JOIN postings doc USING (term)
    WHERE NOT item.is_document
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
