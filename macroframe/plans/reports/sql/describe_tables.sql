-- uses: indicators, yields, production
WITH samples AS (
    SELECT 'economic_indicators' AS table_name, row_number() OVER (ORDER BY area_id, obs_date) AS n, t::JSON AS row
    FROM indicators AS t QUALIFY n <= 3
    UNION ALL
    SELECT 'yield_curve_prices', row_number() OVER (ORDER BY area_id, obs_date) AS n, t::JSON
    FROM yields AS t QUALIFY n <= 3
    UNION ALL
    SELECT 'production_data', row_number() OVER (ORDER BY area_id, obs_date) AS n, t::JSON
    FROM production AS t QUALIFY n <= 3
    UNION ALL
    SELECT 'business_cycles', row_number() OVER (ORDER BY cycle_id) AS n, t::JSON
    FROM business_cycles AS t QUALIFY n <= 3
)
SELECT
    table_name,
    ordinal_position::INT AS column_no,
    coalesce(n, 0)::INT AS sample_no,
    column_name,
    replace(lower(data_type), 'varchar', 'string') AS data_type,
    CASE WHEN data_type = 'DOUBLE' THEN (row ->> column_name)::DOUBLE END AS number_value,
    CASE WHEN data_type <> 'DOUBLE' THEN row ->> column_name END AS text_value
FROM information_schema.columns LEFT JOIN samples USING (table_name)
WHERE table_name IN ('economic_indicators', 'yield_curve_prices', 'production_data', 'business_cycles')
