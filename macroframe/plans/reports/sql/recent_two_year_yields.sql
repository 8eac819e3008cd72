-- uses: yields
SELECT
    area_id,
    obs_date,
    (row_number() OVER by_date)::INT AS row_no,
    dgs2,
    dgs2 - lag(dgs2) OVER by_date AS dgs2_change
FROM yields
WHERE obs_date >= '2023-02-02'
WINDOW by_date AS (PARTITION BY area_id ORDER BY obs_date)
