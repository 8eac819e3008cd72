-- uses: production
SELECT area_id, max(qatngdpmombd) FILTER (year(obs_date) = 2022) AS max_production
FROM production
GROUP BY area_id
