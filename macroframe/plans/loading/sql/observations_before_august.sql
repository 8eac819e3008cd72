-- uses: clean_values
SELECT series_id, obs_date, value
FROM clean_values
WHERE obs_date BETWEEN '2000-12-31' AND '2023-08-02' AND fetched_at < '2023-08-01'
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC) = 1
