-- uses: periods
SELECT
    area_id,
    phase,
    count(*) AS period_count,
    min(days) AS shortest_days,
    max(days) AS longest_days,
    avg(days) AS mean_days
FROM periods
WHERE phase IN ('Expansion', 'Contraction')
GROUP BY ALL
