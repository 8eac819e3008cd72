-- uses: yield_cells, periods
SELECT cycle_id, maturity, area_id, phase, count(value) AS day_count, avg(value) AS mean_yield
FROM yield_cells JOIN periods USING (area_id)
WHERE obs_date >= start_date AND obs_date < end_date
GROUP BY ALL
