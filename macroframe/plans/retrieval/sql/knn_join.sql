-- uses: example_documents
WITH pairs AS (
    SELECT
        question_id,
        example_id,
        list_sum([(pair[1]::DOUBLE - pair[2]) ** 2 FOR pair IN list_zip(q.embedding, d.embedding)]) AS distance
    FROM user_questions AS q JOIN example_documents AS d USING (area_id)
    WHERE len(q.embedding) = 32 AND len(d.embedding) = 32
        AND len([x FOR x IN q.embedding || d.embedding IF isfinite(x)]) = 64
)
SELECT
    question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY distance, example_id)::INT AS hit_no,
    example_id,
    distance
FROM pairs
QUALIFY hit_no <= 4
