-- uses: history_lines
SELECT
    session_id,
    arg_min(message_id, message_no) AS first_message_id,
    min(sent_at) AS started_at,
    max(sent_at) AS last_at,
    max(sent_at) + INTERVAL 600 SECOND AS expires_at,
    count(*) AS message_count
FROM history_lines
GROUP BY session_id, history_no
