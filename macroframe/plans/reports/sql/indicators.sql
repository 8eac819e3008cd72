-- NaN and infinities count as null.
SELECT
    area_id,
    obs_date,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (area_id, obs_date))) THEN COLUMNS(* EXCLUDE (area_id, obs_date)) END
FROM economic_indicators
