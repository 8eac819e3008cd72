-- uses: yields
SELECT
    area_id,
    row_number() OVER (PARTITION BY area_id ORDER BY dgs10 NULLS LAST, obs_date)::INT AS place,
    obs_date,
    dgs10
FROM yields
WHERE obs_date >= '2023-01-01'
QUALIFY place <= 5
