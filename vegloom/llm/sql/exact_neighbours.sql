-- The 20 other rows with the largest inner product for every twentieth embedding, by brute force.
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
scores AS (
    SELECT own.vec_id AS query_id, other.vec_id, list_dot_product(own.vector, other.vector) AS score
    FROM vectors own JOIN vectors other ON own.vec_id <> other.vec_id
    WHERE own.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
