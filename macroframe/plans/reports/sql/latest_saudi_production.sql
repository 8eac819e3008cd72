-- uses: production
SELECT area_id, obs_date, saungdpmombd
FROM production
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY area_id)
