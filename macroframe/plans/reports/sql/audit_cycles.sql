WITH rows_in_context AS (
    SELECT
        *,
        min(cycle_id) OVER (PARTITION BY area_id, peak_month, trough_month, start_date, end_date, phase) AS original,
        start_date - (
            SELECT max(other.end_date)
            FROM business_cycles AS other
            WHERE other.area_id = this.area_id
                AND other.start_date < this.start_date
                AND other.start_date < other.end_date
        ) AS distance
    FROM business_cycles AS this
)
SELECT
    cycle_id,
    area_id,
    CASE
        WHEN cycle_id <> original THEN 'repeated'
        WHEN start_date IS NULL OR end_date IS NULL THEN 'undated'
        WHEN end_date <= start_date THEN 'reversed'
        WHEN coalesce(phase, '') NOT IN ('Expansion', 'Contraction') THEN 'unknown_phase'
        WHEN distance < 0 THEN 'overlap'
        WHEN distance > 0 THEN 'gap'
    END AS finding,
    CASE WHEN finding IN ('overlap', 'gap') THEN abs(distance)::INT END AS days
FROM rows_in_context
WHERE finding IS NOT NULL
