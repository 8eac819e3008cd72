-- uses: parsed_staged_lines, stored_keys
SELECT
    area_id,
    target_table,
    staged_at,
    line_no,
    obs_date,
    CASE
        WHEN obs_date IS NULL THEN 'null_key'
        WHEN count(*) OVER (PARTITION BY area_id, target_table, staged_at, obs_date) > 1 THEN 'repeated_key'
        WHEN stored_keys.area_id IS NOT NULL THEN 'existing_key'
    END AS violation
FROM parsed_staged_lines LEFT JOIN stored_keys USING (area_id, target_table, obs_date)
QUALIFY violation IS NOT NULL
