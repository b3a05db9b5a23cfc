-- uses: clean_reviews
WITH reviews AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, product_name) AS name_uses,
           count(primary_categories) OVER (PARTITION BY product_id, primary_categories) AS votes
    FROM clean_reviews
    WHERE product_id IS NOT NULL
), products AS (
    SELECT product_id, first(primary_categories ORDER BY votes DESC, primary_categories) AS category,
           first(product_name ORDER BY name_uses DESC, product_name) AS product_name, count(*) AS n_reviews,
           count(*) FILTER (rating IN (4, 5)) / count(*) - count(*) FILTER (rating IN (1, 2)) / count(*) AS sentiment,
           sum(rating) / count(*) / 5 AS stars, sum(do_recommend) AS n_recommended
    FROM reviews
    GROUP BY product_id
    HAVING count(*) >= 5 AND max(votes) > 0
), scores AS (
    SELECT *, 0.35 * sentiment + 0.35 * stars + 0.15 * (n_reviews / sum(n_reviews) OVER peers)
              + 0.15 * (n_recommended / coalesce(nullif(sum(n_recommended) OVER peers, 0), 1)) AS total_score_1
    FROM products
    WINDOW peers AS (PARTITION BY category)
), ranks AS (
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY total_score_1 DESC) AS best_rank,
           dense_rank() OVER (PARTITION BY category ORDER BY total_score_1) AS worst_rank
    FROM scores
)
SELECT product_id, if(best_rank <= 3, 'best', 'worst') AS side, category,
       if(best_rank <= 3, best_rank, worst_rank)::INTEGER AS side_rank, total_score_1, n_reviews, product_name
FROM ranks
WHERE best_rank <= 3 OR worst_rank <= 3
