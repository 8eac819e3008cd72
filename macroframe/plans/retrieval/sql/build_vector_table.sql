-- uses: embed_texts(document_texts=example_texts)
SELECT example_id, area_id, question AS text, MAP {'sql_query': sql_query} AS metadata, embed_texts.embedding
FROM sql_examples JOIN embed_texts ON example_id = doc_id
WHERE token_count > 0
