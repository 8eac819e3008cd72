-- uses: question_history, retrieve_context
SELECT
    question_id,
    E'Tools: Search, SQL\n\nBegin!\n\n' || history || E'\nQuestion: ' || question || E'\n ' || context AS prompt
FROM user_questions JOIN question_history USING (question_id) JOIN retrieve_context USING (question_id)
WHERE question <> ''
