-- uses: parsed_staged_lines, production
WITH winners AS (
    SELECT
        area_id,
        obs_date,
        nullif(texts[2], '')::DOUBLE AS saungdpmombd,
        nullif(texts[3], '')::DOUBLE AS arengdpmombd,
        nullif(texts[4], '')::DOUBLE AS irnngdpmombd,
        nullif(texts[5], '')::DOUBLE AS saunxgo,
        nullif(texts[7], '')::DOUBLE AS qatngdpmombd,
        nullif(texts[8], '')::DOUBLE AS kazngdpmombd,
        nullif(texts[9], '')::DOUBLE AS irqnxgo,
        nullif(texts[10], '')::DOUBLE AS irnnxgo,
        nullif(texts[11], '')::DOUBLE AS kwtngdpmombd,
        nullif(texts[12], '')::DOUBLE AS ipn213111s,
        nullif(texts[13], '')::DOUBLE AS pcu213111213111,
        nullif(texts[6], '')::DOUBLE AS dpccrv1q225sbea
    FROM parsed_staged_lines
    WHERE target_table = 'production_data' AND is_well_formed
    QUALIFY row_number() OVER (PARTITION BY area_id, obs_date ORDER BY staged_at DESC, line_no DESC) = 1
)
SELECT *, 'inserted' AS action FROM winners ANTI JOIN production USING (area_id, obs_date)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN production USING (area_id, obs_date)
UNION ALL
SELECT *, 'kept' FROM production ANTI JOIN winners USING (area_id, obs_date)
