-- uses: indicators
SELECT
    area_id,
    obs_date,
    unrate,
    obs_date IS NOT DISTINCT FROM began AS is_start,
    obs_date IS NOT DISTINCT FROM ended AS is_end
FROM indicators
JOIN (
    SELECT area_id, max(start_date) AS began, max(end_date) AS ended
    FROM business_cycles
    WHERE phase = 'Contraction'
    GROUP BY area_id
) USING (area_id)
WHERE is_start OR is_end
