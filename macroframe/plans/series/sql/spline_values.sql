-- uses: current_observations
-- Every row with its series' quadratic spline, where that is defined. The tridiagonal system for the
-- B-spline weights is solved by cyclic reduction, which doubles the span of every equation per pass.
WITH RECURSIVE cells AS (
    SELECT *, (obs_date - DATE '2000-01-01')::DOUBLE AS x FROM current_observations
), points AS (
    SELECT
        series_id, x, value AS y,
        row_number() OVER in_order AS i,
        count(*) OVER (PARTITION BY series_id) AS n,
        lag(x) OVER in_order AS x_before,
        lead(x) OVER in_order AS x_after
    FROM cells
    WHERE value IS NOT NULL
    WINDOW in_order AS (PARTITION BY series_id ORDER BY x)
), spans AS (
    SELECT
        series_id, i,
        if(i = 2, x_before, (x_before + x) / 2) AS t1,
        if(i = n - 1, x_after, (x + x_after) / 2) AS t2
    FROM points
    WHERE i > 1 AND i < n
), pieces AS (
    SELECT
        *,
        (t2 - lag(t1, 1, t1) OVER in_order) * (t2 - t1) AS left_scale,
        (lead(t2, 1, t2) OVER in_order - t1) * (t2 - t1) AS right_scale
    FROM spans
    WINDOW in_order AS (PARTITION BY series_id ORDER BY i)
), equations AS (
    SELECT
        series_id, i, 1 AS stride,
        coalesce((t2 - x) ** 2 / left_scale, 0) AS a,
        coalesce((x - t1) ** 2 / right_scale, 0) AS c,
        1 - a - c AS b,
        y AS d
    FROM points LEFT JOIN pieces USING (series_id, i)
    UNION ALL
    SELECT
        series_id, i, 2 * stride,
        -a * lag(a / b, stride, 0) OVER in_order,
        -c * lead(c / b, stride, 0) OVER in_order,
        b - a * lag(c / b, stride, 0) OVER in_order - c * lead(a / b, stride, 0) OVER in_order,
        d - a * lag(d / b, stride, 0) OVER in_order - c * lead(d / b, stride, 0) OVER in_order
    FROM equations
    WHERE stride < 256
    WINDOW in_order AS (PARTITION BY series_id ORDER BY i)
), weights AS (
    SELECT series_id, i, lag(d / b) OVER in_order AS w0, d / b AS w1, lead(d / b) OVER in_order AS w2
    FROM equations
    WHERE stride = 256
    WINDOW in_order AS (PARTITION BY series_id ORDER BY i)
)
SELECT cells.* EXCLUDE (x), on_spline
FROM cells
LEFT JOIN (
    SELECT
        series_id,
        x,
        any_value(w1 + (w0 - w1) * (t2 - x) ** 2 / left_scale + (w2 - w1) * (x - t1) ** 2 / right_scale) AS on_spline
    FROM (
        SELECT *, unnest(generate_series(ceil(t1)::INT, floor(t2)::INT))::DOUBLE AS x
        FROM pieces JOIN weights USING (series_id, i)
    )
    GROUP BY series_id, x
) USING (series_id, x)
