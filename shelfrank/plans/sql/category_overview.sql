-- uses: product_stats
SELECT category, count(*) AS n_products, count(*) FILTER (n_reviews >= 5) AS n_ranked,
       sum(n_reviews)::BIGINT AS n_reviews, sum(n_recommended)::BIGINT AS n_recommended,
       sum(n_positive) / sum(n_reviews) AS positive_share, sum(n_negative) / sum(n_reviews) AS negative_share,
       sum(mean_rating * n_reviews) / sum(n_reviews) AS mean_rating,
       first(product_id ORDER BY n_reviews DESC, product_id) AS top_product_id,
       max(n_reviews) / sum(n_reviews) AS top_product_share
FROM product_stats
GROUP BY category
