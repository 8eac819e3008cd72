-- uses: history_lines
SELECT session_id, count(*) AS message_count, string_agg(line, E'\n' ORDER BY message_no) AS transcript
FROM history_lines
GROUP BY session_id
