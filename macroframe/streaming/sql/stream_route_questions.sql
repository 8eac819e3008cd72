-- uses: knn_join
SELECT question_id, example_id, query_name, sql_query, distance
FROM user_questions
LEFT JOIN (SELECT * FROM knn_join WHERE hit_no = 1 AND distance <= 1) USING (question_id)
LEFT JOIN sql_examples USING (example_id)
