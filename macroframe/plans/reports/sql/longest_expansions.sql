-- uses: periods
SELECT
    area_id,
    row_number() OVER (PARTITION BY area_id ORDER BY days DESC, start_date)::INT AS place,
    start_date,
    end_date,
    days AS duration_days
FROM periods
WHERE phase = 'Expansion' AND start_date >= '2000-01-01'
QUALIFY place <= 3
