-- uses: read_series
SELECT series_id, obs_date, value, file_id, fetched_at
FROM read_series
QUALIFY row_number() OVER (
    PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC
) = 1
