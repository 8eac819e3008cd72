SELECT series_id, obs_date, fetched_at, unquoted, CASE WHEN isfinite(number) THEN number END AS value
FROM (
    SELECT
        *,
        trim(raw_value, '''') AS unquoted,
        CASE
            WHEN regexp_full_match(unquoted, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(unquoted AS DOUBLE)
        END AS number
    FROM series_observations
)
