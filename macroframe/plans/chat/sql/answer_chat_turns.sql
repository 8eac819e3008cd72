-- uses: assemble_prompts
SELECT
    question_id,
    unnest(['human', 'ai']) AS role,
    session_id,
    asked_at AS sent_at,
    unnest([question, sha256(prompt)]) AS content
FROM user_questions JOIN assemble_prompts USING (question_id)
WHERE session_id IS NOT NULL
