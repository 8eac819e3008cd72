-- uses: periods, yield_cells
WITH last_cycles AS (
    SELECT down.area_id, down.start_date AS cycle_start, up.end_date AS cycle_end
    FROM periods AS down JOIN periods AS up ON down.area_id = up.area_id AND down.end_date = up.start_date
    WHERE down.phase = 'Contraction' AND up.phase = 'Expansion'
    QUALIFY row_number() OVER (PARTITION BY down.area_id ORDER BY cycle_start DESC, cycle_end DESC) = 1
)
SELECT area_id, maturity, cycle_start, cycle_end, count(value) AS day_count, avg(value) AS mean_yield
FROM yield_cells JOIN last_cycles USING (area_id)
WHERE obs_date >= cycle_start AND obs_date < cycle_end
GROUP BY ALL
