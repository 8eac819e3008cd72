-- uses: production
SELECT area_id, avg(ipn213111s) FILTER (obs_date BETWEEN '2023-07-01' AND '2023-07-31') AS mean_production
FROM production
GROUP BY area_id
