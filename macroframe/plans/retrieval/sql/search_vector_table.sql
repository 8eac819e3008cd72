-- uses: build_vector_table, embed_texts(document_texts=question_documents)
WITH pairs AS (
    SELECT
        question_id,
        example_id,
        list_sum([(pair[1]::DOUBLE - pair[2]) ** 2 FOR pair IN list_zip(q.embedding, d.embedding)]) AS distance,
        text,
        metadata['sql_query'] AS sql_query
    FROM user_questions JOIN embed_texts AS q ON question_id = doc_id JOIN build_vector_table AS d USING (area_id)
    WHERE token_count > 0
), hits AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(distance, 6), example_id)::INT AS hit_no
    FROM pairs
    QUALIFY hit_no <= 4
)
SELECT question_id, coalesce(hit_no, 0) AS hit_no, example_id, distance, text, sql_query
FROM user_questions LEFT JOIN hits USING (question_id)
