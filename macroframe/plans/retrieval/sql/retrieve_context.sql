-- uses: knn_join
SELECT
    question_id,
    count(hit_no)::INT AS hit_count,
    coalesce(string_agg(example.question, E'\n\n' ORDER BY hit_no), '') AS context,
    coalesce(
        string_agg(example.question || coalesce(E'\n' || sql_query, ''), E'\n\n' ORDER BY hit_no), ''
    ) AS context_with_sql
FROM user_questions
LEFT JOIN knn_join USING (question_id)
LEFT JOIN sql_examples AS example USING (example_id)
GROUP BY question_id
