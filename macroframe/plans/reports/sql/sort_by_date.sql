-- uses: yields
SELECT row_number() OVER (ORDER BY obs_date, area_id) AS row_no, area_id, obs_date, dgs2, dgs10 FROM yields
