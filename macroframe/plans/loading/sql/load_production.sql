-- uses: prepare_daily_panel
SELECT
    area_id,
    obs_date,
    max(value) FILTER (ticker = 'SAUNGDPMOMBD') AS saungdpmombd,
    max(value) FILTER (ticker = 'ARENGDPMOMBD') AS arengdpmombd,
    max(value) FILTER (ticker = 'IRNNGDPMOMBD') AS irnngdpmombd,
    max(value) FILTER (ticker = 'SAUNXGO') AS saunxgo,
    max(value) FILTER (ticker = 'QATNGDPMOMBD') AS qatngdpmombd,
    max(value) FILTER (ticker = 'KAZNGDPMOMBD') AS kazngdpmombd,
    max(value) FILTER (ticker = 'IRQNXGO') AS irqnxgo,
    max(value) FILTER (ticker = 'IRNNXGO') AS irnnxgo,
    max(value) FILTER (ticker = 'KWTNGDPMOMBD') AS kwtngdpmombd,
    max(value) FILTER (ticker = 'IPN213111S') AS ipn213111s,
    max(value) FILTER (ticker = 'PCU213111213111') AS pcu213111213111,
    max(value) FILTER (ticker = 'DPCCRV1Q225SBEA') AS dpccrv1q225sbea
FROM prepare_daily_panel JOIN series_catalog USING (series_id, area_id, target_table)
WHERE target_table = 'production_data'
GROUP BY area_id, obs_date
