-- uses: indicators
SELECT area_id, avg(civpart) FILTER (year(obs_date) = 2022) AS mean_civpart FROM indicators GROUP BY area_id
