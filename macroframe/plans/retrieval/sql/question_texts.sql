SELECT question_id AS item_id, question AS text FROM user_questions
