-- uses: yields
SELECT area_id, obs_date, year(obs_date)::INT AS obs_year, * EXCLUDE (area_id, obs_date)
FROM yields
WHERE obs_date BETWEEN '2022-10-01' AND '2023-03-31'
