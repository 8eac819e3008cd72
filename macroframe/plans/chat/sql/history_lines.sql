-- uses: message_log
SELECT
    *,
    CASE role WHEN 'human' THEN 'Human: ' WHEN 'ai' THEN 'AI: ' ELSE 'System: ' END || content AS line,
    count(*) FILTER (pause > INTERVAL 600 SECOND) OVER (PARTITION BY session_id ORDER BY message_no) AS history_no
FROM (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY session_id ORDER BY message_no) AS pause
    FROM message_log
)
