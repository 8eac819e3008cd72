SELECT *
FROM sql_examples
WHERE question <> ''
QUALIFY example_id = max(example_id) OVER (PARTITION BY area_id, question)
