-- uses: usable_vectors
WITH candidates AS (
    SELECT entry_id, category, embedding::DOUBLE[] AS c
    FROM category_vectors
    WHERE list_size = 6 AND len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
), offers AS (
    SELECT src_pos, v, unnest((SELECT list(candidates) FROM candidates), max_depth := 2) FROM usable_vectors
)
SELECT src_pos, category,
       coalesce(list_dot_product(v, c) / nullif(sqrt(list_dot_product(v, v)) * sqrt(list_dot_product(c, c)), 0), 0)
           AS cosine
FROM offers
QUALIFY row_number() OVER (PARTITION BY src_pos ORDER BY cosine DESC, entry_id) = 1
