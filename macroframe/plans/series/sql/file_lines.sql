-- uses: classified_files
-- The data lines of accepted files. The date is null on bad lines.
SELECT
    file_id,
    line_no::INT AS line_no,
    series_id,
    fetched_at,
    CASE
        WHEN regexp_full_match(line, '[0-9]{4}-[0-9]{2}-[0-9]{2},[^,]*') AND line NOT LIKE '0000%'
        THEN try_cast(line[:10] AS DATE)
    END AS obs_date,
    trim(line[12:], '''') AS unquoted
FROM (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM classified_files
    WHERE status = 'accepted'
)
WHERE line_no > 1 AND line <> ''
