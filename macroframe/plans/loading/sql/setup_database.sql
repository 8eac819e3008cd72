SELECT
    area_id,
    row_number() OVER (PARTITION BY area_id ORDER BY start_date NULLS LAST, min(cycle_id))::INT AS cycle_no,
    peak_month,
    trough_month,
    start_date,
    end_date,
    phase
FROM business_cycles
GROUP BY area_id, peak_month, trough_month, start_date, end_date, phase
