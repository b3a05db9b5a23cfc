-- uses: clean_reviews, assign_review_categories
WITH pieces AS (
    SELECT src_pos, product_id, category, cosine, unnest(string_split(primary_categories, ',')) AS piece
    FROM clean_reviews JOIN assign_review_categories USING (src_pos)
), departments AS (
    SELECT DISTINCT * EXCLUDE (piece),
           regexp_replace(piece, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS department
    FROM pieces
)
SELECT department, category, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
       avg(cosine) AS mean_cosine, count(*) / sum(count(*)) OVER (PARTITION BY department) AS department_share
FROM departments
WHERE department <> ''
GROUP BY department, category
