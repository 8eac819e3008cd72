-- uses: indicator_cells, periods
SELECT
    area_id,
    start_date,
    end_date,
    measure,
    arg_max(value, obs_date) FILTER (obs_date <= start_date) AS start_value,
    arg_max(value, obs_date) FILTER (obs_date <= end_date) AS end_value,
    end_value - start_value AS value_change,
    min(value) FILTER (obs_date >= start_date AND obs_date < end_date) AS min_value,
    max(value) FILTER (obs_date >= start_date AND obs_date < end_date) AS max_value
FROM indicator_cells JOIN periods USING (area_id)
WHERE phase = 'Contraction' AND value IS NOT NULL
GROUP BY area_id, start_date, end_date, measure
HAVING min_value IS NOT NULL
