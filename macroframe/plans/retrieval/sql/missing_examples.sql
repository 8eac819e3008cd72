-- uses: stream_route_questions
SELECT
    area_id,
    reviewed_query,
    count(*) AS question_count,
    count(*) - count(example_id) AS unmatched_count,
    count(example_id) FILTER (query_name IS DISTINCT FROM reviewed_query) AS misrouted_count
FROM user_questions JOIN stream_route_questions USING (question_id)
WHERE reviewed_query <> 'other'
GROUP BY ALL
HAVING unmatched_count + misrouted_count > 0
