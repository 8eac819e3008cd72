-- uses: yields
SELECT
    recession.area_id,
    start_date,
    count(dgs2 + dgs10) AS known_days,
    count(*) FILTER (dgs10 < dgs2) AS inverted_days,
    min(obs_date) FILTER (dgs10 < dgs2) AS first_inversion,
    (start_date - first_inversion)::INT AS lead_days
FROM (
    SELECT DISTINCT area_id, start_date FROM business_cycles WHERE phase = 'Contraction' AND start_date IS NOT NULL
) AS recession
LEFT JOIN yields ON yields.area_id = recession.area_id AND start_date - obs_date BETWEEN 1 AND 730
GROUP BY recession.area_id, start_date
