-- uses: prepare_daily_panel
SELECT
    area_id,
    obs_date,
    max(value) FILTER (ticker = 'DGS1MO') AS dgs1mo,
    max(value) FILTER (ticker = 'DGS3MO') AS dgs3mo,
    max(value) FILTER (ticker = 'DGS6MO') AS dgs6mo,
    max(value) FILTER (ticker = 'DGS1') AS dgs1,
    max(value) FILTER (ticker = 'DGS2') AS dgs2,
    max(value) FILTER (ticker = 'DGS3') AS dgs3,
    max(value) FILTER (ticker = 'DGS5') AS dgs5,
    max(value) FILTER (ticker = 'DGS7') AS dgs7,
    max(value) FILTER (ticker = 'DGS10') AS dgs10,
    max(value) FILTER (ticker = 'DGS20') AS dgs20,
    max(value) FILTER (ticker = 'DGS30') AS dgs30
FROM prepare_daily_panel JOIN series_catalog USING (series_id, area_id, target_table)
WHERE target_table = 'yield_curve_prices'
GROUP BY area_id, obs_date
