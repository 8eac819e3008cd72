-- uses: current_observations
SELECT
    series_id,
    count(ticker) > 0 AS is_listed,
    count(obs_date) AS date_count,
    count(value) AS known_count,
    min(obs_date) FILTER (value IS NOT NULL) AS first_known,
    max(obs_date) FILTER (value IS NOT NULL) AS last_known,
    max(gap::INT) FILTER (value IS NOT NULL) AS longest_gap_days
FROM (
    SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY series_id, value IS NULL ORDER BY obs_date) AS gap
    FROM current_observations
)
FULL JOIN series_catalog USING (series_id)
GROUP BY ALL
