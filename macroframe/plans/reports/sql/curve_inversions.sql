-- uses: yields
WITH days AS (
    SELECT area_id, obs_date, dgs10 - dgs2 AS spread, max(obs_date) OVER (PARTITION BY area_id) AS table_end
    FROM yields
), inverted AS (
    SELECT *, lag(obs_date) OVER (PARTITION BY area_id ORDER BY obs_date) < obs_date - 1 AS after_break
    FROM days
    WHERE spread < 0
)
SELECT
    area_id,
    min(obs_date) AS first_date,
    max(obs_date) AS last_date,
    count(*)::INT AS day_count,
    min(spread) AS deepest_spread,
    bool_or(obs_date = table_end) AS is_ongoing
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY area_id ORDER BY obs_date) AS run FROM inverted)
GROUP BY area_id, run
