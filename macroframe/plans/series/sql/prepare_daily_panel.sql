-- uses: spline_values(current_observations=align_series)
WITH filled AS (
    SELECT
        * EXCLUDE (value),
        coalesce(
            value,
            on_spline,
            last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY obs_date DESC),
            last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY obs_date)
        ) AS value,
        lead(obs_date, 1, obs_date + 1) OVER (PARTITION BY series_id ORDER BY obs_date) - obs_date AS days
    FROM spline_values
)
SELECT series_id, obs_date + unnest(range(days))::INT AS obs_date, area_id, target_table, value FROM filled
