-- uses: spline_values
SELECT
    series_id,
    obs_date,
    coalesce(value, on_spline) AS value,
    value IS NULL AND on_spline IS NOT NULL AS is_interpolated
FROM spline_values
