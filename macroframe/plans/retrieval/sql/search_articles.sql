-- uses: search_documents(document_texts=article_texts search_texts=question_texts)
SELECT question_id, article_id, page_url, headline, score
FROM user_questions
LEFT JOIN search_documents ON question_id = item_id AND hit_no = 1
LEFT JOIN finance_articles ON doc_id = article_id
