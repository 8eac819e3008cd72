WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), pairs AS (
    SELECT
        a.vec_id,
        b.vec_id AS neighbor_id,
        list_sum([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(a.v, b.v)]) AS distance
    FROM vectors AS a, vectors AS b
)
SELECT
    vec_id,
    row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbor_id)::INT AS hit_no,
    neighbor_id,
    distance
FROM pairs
QUALIFY hit_no <= 4
