-- The sketch only nominates wordings; their counts, and so the result, are exact.
SELECT wording, count(*) AS count_estimate
FROM (
    SELECT array_to_string(regexp_extract_all(lower(question), '[\p{L}\p{Nd}]+'), ' ') AS wording
    FROM user_questions
)
WHERE wording <> ''
GROUP BY wording
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
