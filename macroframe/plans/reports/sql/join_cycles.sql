-- uses: indicators, periods
SELECT area_id, obs_date, cycle_id, phase, unrate
FROM indicators JOIN periods USING (area_id)
WHERE obs_date >= start_date AND obs_date < end_date
