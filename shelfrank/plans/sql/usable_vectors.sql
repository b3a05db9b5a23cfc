-- The review vectors with exactly 32 finite numbers.
SELECT src_pos, embedding::DOUBLE[] AS v
FROM review_vectors
WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
