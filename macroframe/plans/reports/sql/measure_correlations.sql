-- uses: yield_cells, indicator_cells
SELECT
    area_id,
    maturity,
    measure AS indicator,
    count(*) AS day_count,
    CASE
        WHEN count(DISTINCT x.value) > 1 AND count(DISTINCT y.value) > 1 THEN corr(x.value, y.value)
    END AS correlation
FROM yield_cells AS x JOIN indicator_cells AS y USING (area_id, obs_date)
WHERE x.value IS NOT NULL AND y.value IS NOT NULL
GROUP BY ALL
