-- uses: prepare_daily_panel, panel_before_august
SELECT series_id, obs_date, new.value, old.value AS old_value, old.area_id IS NULL AS is_new
FROM prepare_daily_panel AS new
LEFT JOIN panel_before_august AS old USING (series_id, obs_date)
WHERE (new.area_id, new.target_table) IN (
    SELECT (area_id, target_table)
    FROM series_observations AS late JOIN series_catalog USING (series_id)
    WHERE fetched_at >= '2023-08-01' AND late.obs_date BETWEEN '2000-12-31' AND '2023-08-02'
)
