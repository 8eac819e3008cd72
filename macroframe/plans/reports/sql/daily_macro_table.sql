-- uses: indicators, yields, production
SELECT day.*, phase
FROM (
    SELECT *
    FROM indicators FULL JOIN yields USING (area_id, obs_date) FULL JOIN production USING (area_id, obs_date)
) AS day
LEFT JOIN business_cycles AS cycle
    ON day.area_id = cycle.area_id AND obs_date >= start_date AND obs_date < end_date
QUALIFY row_number() OVER (PARTITION BY day.area_id, obs_date ORDER BY start_date DESC, cycle_id DESC) = 1
