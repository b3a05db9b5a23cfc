-- uses: clean_reviews, resolve_sentiment
WITH cells AS (
    SELECT unnest(['product_id', 'product_name', 'rating', 'sentiment']) AS column_name,
           unnest([product_id, product_name, rating::VARCHAR, sentiment]) AS column_value
    FROM clean_reviews LEFT JOIN resolve_sentiment USING (src_pos)
)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value NULLS LAST) AS value_rank,
       column_value, count(*) AS n_reviews
FROM cells
GROUP BY column_name, column_value
