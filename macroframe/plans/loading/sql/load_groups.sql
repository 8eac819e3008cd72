-- uses: stored_cells(indicators=loaded_indicators yields=loaded_yields production=load_production)
SELECT
    target_table,
    area_id,
    measure,
    count(*) AS day_count,
    min(obs_date) AS first_date,
    max(obs_date) AS last_date,
    count(value) AS known_count,
    min(value) AS min_value,
    avg(value) AS mean_value,
    max(value) AS max_value
FROM stored_cells
GROUP BY ALL
