-- uses: history_lines
SELECT
    message_id,
    session_id,
    role,
    count(*) OVER earlier AS history_count,
    coalesce(string_agg(line, E'\n') OVER earlier, '') AS history
FROM history_lines
WINDOW earlier AS (
    PARTITION BY session_id, history_no ORDER BY message_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
