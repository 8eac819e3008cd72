-- uses: loaded_observations
SELECT series_id, obs_date, area_id, target_table, value, own.obs_date IS NOT NULL AS is_observed
FROM (SELECT DISTINCT area_id, target_table, obs_date FROM loaded_observations NATURAL JOIN series_catalog)
JOIN series_catalog USING (area_id, target_table)
LEFT JOIN loaded_observations AS own USING (series_id, obs_date)
