SELECT
    file_id,
    series_id,
    fetched_at,
    string_split(replace(csv_text, E'\r\n', E'\n'), E'\n') AS lines,
    CASE
        WHEN ticker IS NULL THEN 'unlisted'
        WHEN coalesce(csv_text, '') = '' THEN 'empty'
        WHEN lines[1] <> 'DATE,' || ticker THEN 'bad_header'
        ELSE 'accepted'
    END AS status
FROM series_files LEFT JOIN series_catalog USING (series_id)
