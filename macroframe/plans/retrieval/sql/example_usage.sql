-- uses: example_documents, knn_join
SELECT
    example_id,
    example_documents.area_id,
    count(hit_no) AS hit_count,
    count(*) FILTER (hit_no = 1) AS top_count,
    count(reviewed_query) FILTER (hit_no = 1) AS reviewed_count,
    count(*) FILTER (hit_no = 1 AND reviewed_query = query_name) AS agreed_count
FROM example_documents LEFT JOIN knn_join USING (example_id) LEFT JOIN user_questions USING (question_id)
GROUP BY ALL
