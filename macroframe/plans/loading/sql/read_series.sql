-- uses: file_lines
SELECT
    * EXCLUDE (unquoted),
    CASE
        WHEN regexp_full_match(unquoted, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(unquoted AS DOUBLE))
        THEN try_cast(unquoted AS DOUBLE)
    END AS value
FROM file_lines
WHERE obs_date BETWEEN '2000-12-31' AND '2023-08-02'
