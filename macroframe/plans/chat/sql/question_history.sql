-- uses: history_lines
WITH last_messages AS (
    SELECT question_id, session_id, history_no, message_no AS last_no
    FROM user_questions JOIN history_lines USING (session_id)
    WHERE sent_at < asked_at
    QUALIFY message_no = max(message_no) OVER (PARTITION BY question_id)
        AND asked_at - sent_at <= INTERVAL 600 SECOND
), recalled AS (
    SELECT * FROM last_messages JOIN history_lines USING (session_id, history_no) WHERE message_no <= last_no
)
SELECT
    question_id,
    count(line) AS history_count,
    coalesce(string_agg(line, E'\n' ORDER BY message_no), '') AS history
FROM user_questions LEFT JOIN recalled USING (question_id)
GROUP BY question_id
