-- uses: loaded_observations
SELECT
    series_id,
    count(*) AS pair_count,
    regr_intercept(value, earlier) AS intercept,
    regr_slope(value, earlier) AS slope,
    max(obs_date) AS last_date,
    intercept + slope * arg_max(value, obs_date) AS forecast
FROM (
    SELECT *, lag(value) OVER (PARTITION BY series_id ORDER BY obs_date) AS earlier
    FROM loaded_observations
    WHERE value IS NOT NULL
)
WHERE earlier IS NOT NULL
GROUP BY series_id
HAVING pair_count >= 10 AND count(DISTINCT earlier) > 1
