-- uses: yields, indicators
SELECT
    row_number() OVER (ORDER BY dgs10 - dgs2, area_id, obs_date)::INT AS row_no,
    area_id,
    obs_date,
    dgs10 - dgs2 AS spread,
    unrate
FROM yields LEFT JOIN indicators USING (area_id, obs_date)
WHERE spread IS NOT NULL
QUALIFY row_no <= 10
