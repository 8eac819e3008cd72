SELECT
    example_id,
    area_id,
    question,
    sql_query,
    embedding,
    CASE
        WHEN added_at < '2023-07-01' THEN 'kept'
        WHEN min(added_at) OVER document < '2023-07-01' THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM sql_examples
WHERE question <> '' AND len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
WINDOW document AS (PARTITION BY area_id, question)
QUALIFY example_id = max(example_id) OVER document
