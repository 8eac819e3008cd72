-- uses: indicator_cells
WITH means AS (
    SELECT
        area_id,
        measure,
        date_trunc('month', obs_date)::DATE AS month_start,
        count(*) AS day_count,
        avg(value) AS mean_value
    FROM indicator_cells
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, month_ago.mean_value AS prior_month_mean, year_ago.mean_value AS year_ago_mean
FROM means AS this
LEFT JOIN (SELECT * REPLACE (month_start + INTERVAL 1 MONTH AS month_start) FROM means) AS month_ago
    USING (area_id, measure, month_start)
LEFT JOIN (SELECT * REPLACE (month_start + INTERVAL 1 YEAR AS month_start) FROM means) AS year_ago
    USING (area_id, measure, month_start)
