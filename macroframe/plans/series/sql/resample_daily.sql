-- uses: loaded_observations
SELECT day.series_id, day.obs_date, seen.value, seen.obs_date AS source_date
FROM (
    SELECT series_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM loaded_observations
    GROUP BY series_id
) AS day
ASOF JOIN loaded_observations AS seen ON day.series_id = seen.series_id AND day.obs_date >= seen.obs_date
