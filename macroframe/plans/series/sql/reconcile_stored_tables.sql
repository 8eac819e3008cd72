-- uses: loaded_observations, stored_cells
SELECT
    series_id,
    count(*) AS observed_count,
    count(*) FILTER (cell IS NULL) AS absent_count,
    count(*) FILTER (cell <> value) AS differing_count,
    max(abs(cell - value)) AS max_difference
FROM loaded_observations
JOIN series_catalog USING (series_id)
LEFT JOIN (SELECT target_table, area_id, obs_date, upper(measure) AS ticker, value AS cell FROM stored_cells)
    USING (target_table, area_id, obs_date, ticker)
WHERE value IS NOT NULL
GROUP BY series_id
