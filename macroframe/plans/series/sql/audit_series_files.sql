-- uses: classified_files, file_lines
SELECT
    file_id,
    series_id,
    status,
    CASE WHEN status = 'accepted' THEN count(obs_date) END AS good_lines,
    count(line_no) - good_lines AS bad_lines,
    good_lines - count(DISTINCT obs_date) AS repeated_lines,
    min(obs_date) AS first_date,
    max(obs_date) AS last_date
FROM classified_files LEFT JOIN file_lines USING (file_id, series_id)
GROUP BY file_id, series_id, status
