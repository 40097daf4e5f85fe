WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), products AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.x * v.x)::BIGINT AS score
    FROM components q JOIN components v ON q.place = v.place AND q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM products QUALIFY rank <= 20
