-- uses: indicators
SELECT area_id, max(unrate) FILTER (year(obs_date) = 2022) AS max_unrate FROM indicators GROUP BY area_id
