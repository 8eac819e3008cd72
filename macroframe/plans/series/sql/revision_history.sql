-- uses: clean_values
WITH changes AS (
    SELECT series_id, obs_date, fetched_at, lag(value) OVER in_order AS old_value, value AS new_value
    FROM (SELECT DISTINCT * FROM clean_values)
    WINDOW in_order AS (PARTITION BY series_id, obs_date ORDER BY fetched_at)
    QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
)
SELECT
    series_id,
    obs_date,
    row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at)::INT AS revision_no,
    fetched_at,
    old_value,
    new_value
FROM changes
