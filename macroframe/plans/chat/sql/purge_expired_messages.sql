-- uses: history_lines(message_log=messages_until_now)
SELECT message_id, session_id, sent_at, role, content
FROM history_lines
QUALIFY max(sent_at) OVER (PARTITION BY session_id, history_no) >= '2023-08-02 11:50:00'
