SELECT
    *,
    string_split(csv_line, ',') AS texts,
    CASE
        WHEN regexp_full_match(texts[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00') AND csv_line NOT LIKE '0000%'
        THEN try_cast(csv_line[:10] AS DATE)
    END AS obs_date,
    CASE target_table
        WHEN 'economic_indicators' THEN 5 WHEN 'yield_curve_prices' THEN 11 WHEN 'production_data' THEN 12
    END AS width,
    coalesce(
        obs_date IS NOT NULL AND len(texts) = width + 1 AND list_bool_and([
            field = '' OR regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
            FOR field IN texts[2:]
        ]),
        false
    ) AS is_well_formed
FROM staged_lines
