SELECT question_id AS doc_id, question AS text FROM user_questions
