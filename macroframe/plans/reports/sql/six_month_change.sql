-- uses: yields
SELECT area_id, obs_date, dgs2, earlier_date, earlier_dgs2, dgs2 - earlier_dgs2 AS dgs2_change
FROM (SELECT *, (obs_date - INTERVAL 6 MONTH)::DATE AS earlier_date FROM yields)
LEFT JOIN (SELECT area_id, obs_date AS earlier_date, dgs2 AS earlier_dgs2 FROM yields)
    USING (area_id, earlier_date)
