-- uses: stored_cells
SELECT
    area_id,
    measure,
    count(value) AS day_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    median(value) AS median_value
FROM stored_cells
GROUP BY ALL
