-- uses: clean_values
SELECT
    fetched_at::DATE AS fetch_date,
    coalesce(target_table, 'unlisted') AS target_table,
    count(DISTINCT (series_id, fetched_at)) AS download_count,
    count(value) AS number_count,
    count(*) FILTER (coalesce(raw_value, '.') = '.') AS missing_count,
    count(*) - number_count - missing_count AS junk_count
FROM (SELECT DISTINCT * FROM series_observations)
JOIN (SELECT DISTINCT * FROM clean_values) USING (series_id, obs_date, fetched_at)
LEFT JOIN series_catalog USING (series_id)
GROUP BY 1, 2
