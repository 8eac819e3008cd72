-- uses: document_texts, document_tokens
WITH counted AS (
    SELECT doc_id, count(*) AS token_count, histogram(('0x' || md5(token)[:8])::BIGINT % 64) AS counts
    FROM document_tokens
    GROUP BY doc_id
), embedded AS (
    SELECT doc_id, token_count, [(coalesce(counts[bucket], 0) / norm)::FLOAT FOR bucket IN range(64)] AS embedding
    FROM (SELECT *, sqrt(list_sum([n * n FOR n IN map_values(counts)])) AS norm FROM counted)
)
SELECT doc_id, coalesce(token_count, 0) AS token_count, embedding
FROM document_texts LEFT JOIN embedded USING (doc_id)
