-- uses: clean_values, current_observations
WITH visible AS (
    SELECT series_id, cutoff::DATE AS cutoff_date, obs_date, value AS known_value
    FROM clean_values
    JOIN generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2023-08-01', INTERVAL 1 MONTH) AS months(cutoff)
        ON fetched_at < cutoff AND obs_date < cutoff
    QUALIFY row_number() OVER (PARTITION BY series_id, cutoff, obs_date ORDER BY fetched_at DESC) = 1
)
SELECT series_id, cutoff_date, obs_date, known_value, value AS final_value
FROM visible JOIN current_observations USING (series_id, obs_date)
WHERE known_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, cutoff_date ORDER BY obs_date DESC) = 1
