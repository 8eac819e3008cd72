-- uses: clean_values
SELECT series_id, obs_date, value, fetched_at, count(*) OVER point AS download_count
FROM (SELECT DISTINCT * FROM clean_values)
WINDOW point AS (PARTITION BY series_id, obs_date)
QUALIFY fetched_at = max(fetched_at) OVER point
