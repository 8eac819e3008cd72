-- uses: yield_cells
SELECT
    area_id,
    maturity,
    count(value) FILTER (year(obs_date) = 2022) AS day_count,
    median(value) FILTER (year(obs_date) = 2022) AS median_yield
FROM yield_cells
WHERE maturity IN ('dgs1mo', 'dgs3mo', 'dgs6mo', 'dgs1')
GROUP BY ALL
