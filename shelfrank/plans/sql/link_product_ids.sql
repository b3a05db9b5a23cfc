WITH RECURSIVE products AS (
    SELECT product_id, count(*) AS n_rows FROM raw_reviews WHERE product_id IS NOT NULL GROUP BY product_id
), codes AS (
    SELECT DISTINCT product_id,
           nullif(regexp_replace(piece, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS code
    FROM (SELECT product_id, unnest(string_split(asins, ',')) AS piece FROM raw_reviews WHERE product_id IS NOT NULL)
), reached(product_id, other) AS (
    SELECT product_id, product_id FROM products
    UNION
    SELECT reached.product_id, far.product_id
    FROM reached JOIN codes near ON near.product_id = reached.other JOIN codes far ON far.code = near.code
)
SELECT product_id, group_id, count(*) OVER members AS n_products, (sum(n_rows) OVER members)::BIGINT AS n_group_rows
FROM products JOIN (SELECT product_id, min(other) AS group_id FROM reached GROUP BY product_id) USING (product_id)
WINDOW members AS (PARTITION BY group_id)
