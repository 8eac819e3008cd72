-- uses: yield_cells
SELECT
    maturity,
    row_number() OVER (PARTITION BY maturity ORDER BY abs(value - eve) DESC, area_id, obs_date)::INT AS place,
    area_id,
    obs_date,
    value - eve AS yield_move
FROM yield_cells
JOIN (SELECT area_id, maturity, obs_date + 1 AS obs_date, value AS eve FROM yield_cells)
    USING (area_id, maturity, obs_date)
WHERE yield_move IS NOT NULL
QUALIFY place <= 10
