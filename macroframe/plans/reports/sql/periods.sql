SELECT area_id, start_date, end_date, phase, min(cycle_id) AS cycle_id, (end_date - start_date)::INT AS days
FROM business_cycles
WHERE start_date IS NOT NULL AND end_date IS NOT NULL
GROUP BY ALL
