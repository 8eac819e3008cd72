-- uses: yields
SELECT * FROM yields UNPIVOT INCLUDE NULLS (value FOR maturity IN (* EXCLUDE (area_id, obs_date)))
