-- uses: stored_cells
SELECT area_id, ticker, obs_date, min(series_id) AS series_id, value
FROM (SELECT *, upper(measure) AS ticker FROM stored_cells)
LEFT JOIN series_catalog USING (area_id, target_table, ticker)
WHERE ticker IN ('UNRATE', 'DGS2', 'DGS10', 'IPN213111S')
    AND year(obs_date) BETWEEN 2020 AND 2022
    AND value IS NOT NULL
GROUP BY ALL
