-- uses: current_observations
SELECT series_id, obs_date, value
FROM current_observations
WHERE obs_date BETWEEN '2000-12-31' AND '2023-08-02'
