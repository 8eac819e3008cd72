-- uses: example_documents
SELECT example_id AS doc_id, question AS text FROM example_documents
