-- uses: parsed_staged_lines, stored_keys
-- Plays each area's files in turn, carrying the dates that its table holds.
WITH RECURSIVE files AS (
    SELECT
        area_id,
        target_table,
        staged_at,
        row_number() OVER (PARTITION BY area_id, target_table ORDER BY staged_at) AS turn,
        list(obs_date) AS dates,
        CASE
            WHEN NOT bool_and(is_well_formed) THEN 'malformed'
            WHEN count(DISTINCT obs_date) < count(*) THEN 'repeated_key'
        END AS fault
    FROM parsed_staged_lines
    GROUP BY area_id, target_table, staged_at
), turns AS (
    SELECT
        area_id, target_table, 0::BIGINT AS turn, '' AS status,
        coalesce(list(obs_date) FILTER (obs_date IS NOT NULL), []) AS held
    FROM files LEFT JOIN stored_keys USING (area_id, target_table)
    WHERE files.turn = 1
    GROUP BY area_id, target_table
    UNION ALL
    SELECT
        area_id, target_table, files.turn,
        coalesce(fault, if(list_has_any(held, dates), 'existing_key', 'loaded')) AS verdict,
        if(verdict = 'loaded', held || dates, held)
    FROM turns JOIN files USING (area_id, target_table)
    WHERE files.turn = turns.turn + 1
)
SELECT area_id, target_table, staged_at, status, len(dates) AS line_count, len(held) AS rows_after
FROM turns JOIN files USING (area_id, target_table, turn)
