-- uses: current_observations
SELECT day.series_id, day.obs_date, known.value, known.obs_date AS source_date
FROM current_observations AS day
ASOF LEFT JOIN (SELECT * FROM current_observations WHERE value IS NOT NULL) AS known
    ON day.series_id = known.series_id AND day.obs_date <= known.obs_date
