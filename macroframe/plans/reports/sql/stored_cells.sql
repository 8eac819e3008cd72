-- uses: indicator_cells, yield_cells, production
SELECT 'economic_indicators' AS target_table, * FROM indicator_cells
UNION ALL
SELECT 'yield_curve_prices', * FROM yield_cells
UNION ALL
SELECT 'production_data', *
FROM production UNPIVOT INCLUDE NULLS (value FOR measure IN (* EXCLUDE (area_id, obs_date)))
