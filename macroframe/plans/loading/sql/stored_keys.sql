SELECT 'economic_indicators' AS target_table, area_id, obs_date FROM economic_indicators
UNION ALL SELECT 'yield_curve_prices', area_id, obs_date FROM yield_curve_prices
UNION ALL SELECT 'production_data', area_id, obs_date FROM production_data
