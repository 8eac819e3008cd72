WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark
), item_windows AS (
    SELECT item_id, size, unnest([array_to_string(words[i:i + size - 1], ' ')
        FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM item_words WHERE size > 0
), document_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM document_words, (SELECT DISTINCT size FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
        FROM document_windows JOIN item_windows USING (size, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
