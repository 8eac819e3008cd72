-- uses: indicators
SELECT * FROM indicators UNPIVOT INCLUDE NULLS (value FOR measure IN (* EXCLUDE (area_id, obs_date)))
