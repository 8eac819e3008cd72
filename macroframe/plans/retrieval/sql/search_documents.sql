-- uses: document_tokens, search_texts
WITH lengths AS (
    SELECT doc_id, count(*) / avg(count(*)) OVER () AS relative_length, count(*) OVER () AS corpus_size
    FROM document_tokens
    GROUP BY doc_id
), postings AS (
    SELECT doc_id, token, count(*)::DOUBLE AS frequency, count(*) OVER (PARTITION BY token)::DOUBLE AS holders
    FROM document_tokens
    GROUP BY doc_id, token
), terms AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS token
    FROM search_texts
), scores AS (
    SELECT
        item_id,
        doc_id,
        sum(
            ln(1 + (corpus_size - holders + 0.5) / (holders + 0.5))
            * frequency * 2.2 / (frequency + 1.2 * (0.25 + 0.75 * relative_length))
        ) AS score
    FROM terms JOIN postings USING (token) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT
    item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, doc_id)::INT AS hit_no,
    doc_id,
    score
FROM scores
QUALIFY hit_no <= 10
