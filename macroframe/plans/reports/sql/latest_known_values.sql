-- uses: stored_cells
SELECT
    area_id,
    measure,
    max(obs_date) AS table_date,
    max(obs_date) FILTER (value IS NOT NULL) AS known_date,
    arg_max(value, obs_date) FILTER (value IS NOT NULL) AS value,
    (DATE '2023-08-02' - known_date)::INT AS age_days
FROM stored_cells
GROUP BY area_id, measure
