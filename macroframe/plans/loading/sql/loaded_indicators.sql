-- uses: prepare_daily_panel
SELECT
    area_id,
    obs_date,
    max(value) FILTER (ticker = 'UNRATE') AS unrate,
    max(value) FILTER (ticker = 'PAYEMS') AS payems,
    max(value) FILTER (ticker = 'ICSA') AS icsa,
    max(value) FILTER (ticker = 'CIVPART') AS civpart,
    max(value) FILTER (ticker = 'INDPRO') AS indpro
FROM prepare_daily_panel JOIN series_catalog USING (series_id, area_id, target_table)
WHERE target_table = 'economic_indicators'
GROUP BY area_id, obs_date
