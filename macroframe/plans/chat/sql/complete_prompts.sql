SELECT
    question_id,
    CASE WHEN length(question) > 500 THEN 'failed' WHEN question <> '' THEN 'ok' ELSE 'skipped' END AS status,
    CASE WHEN status = 'ok' THEN sha256(question) END AS completion,
    CASE
        WHEN status = 'failed'
        THEN 'ValueError: the prompt has ' || length(question) || ' characters, more than 500'
    END AS error
FROM user_questions
