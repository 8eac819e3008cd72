SELECT article_id AS doc_id, article_text AS text FROM finance_articles
