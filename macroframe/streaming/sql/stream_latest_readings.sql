-- uses: current_observations
SELECT
    series_id,
    max(obs_date) FILTER (value IS NOT NULL AND obs_date <= '2023-08-02') AS obs_date,
    arg_max(value, obs_date) FILTER (value IS NOT NULL AND obs_date <= '2023-08-02') AS value,
    max(fetched_at) AS last_fetched_at
FROM current_observations
GROUP BY series_id
