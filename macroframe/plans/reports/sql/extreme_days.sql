-- uses: stored_cells
SELECT
    area_id,
    upper(measure) AS ticker,
    row_number() OVER (PARTITION BY area_id, measure ORDER BY value DESC, obs_date)::INT AS place,
    obs_date,
    value
FROM stored_cells
WHERE ticker IN ('UNRATE', 'DGS2', 'DGS10', 'IPN213111S') AND value IS NOT NULL
QUALIFY place <= 5
