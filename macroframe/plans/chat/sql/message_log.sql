SELECT
    message_id,
    session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY sent_at, message_id) AS message_no,
    sent_at,
    body ->> '$.type' AS role,
    body ->> '$.data.content' AS content
FROM (SELECT DISTINCT message_id, session_id, sent_at, try_cast(payload AS JSON) AS body FROM chat_messages)
WHERE role IN ('human', 'ai', 'system') AND json_type(body, '$.data.content') = 'VARCHAR'
