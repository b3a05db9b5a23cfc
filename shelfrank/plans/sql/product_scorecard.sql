-- uses: product_stats
WITH parts AS (
    SELECT product_id, category, n_reviews, n_positive / n_reviews AS positive_ratio,
           n_negative / n_reviews AS negative_ratio, n_neutral / n_reviews AS neutral_ratio,
           positive_ratio - negative_ratio AS sentiment_score, mean_rating / 5 AS rating_score,
           n_reviews / sum(n_reviews) OVER peers AS frequency_score,
           n_recommended / coalesce(nullif(sum(n_recommended) OVER peers, 0), 1) AS recommendation_score
    FROM product_stats
    WHERE n_reviews >= 5
    WINDOW peers AS (PARTITION BY category)
), totals AS (
    SELECT *,
           0.35 * sentiment_score + 0.35 * rating_score + 0.15 * frequency_score + 0.15 * recommendation_score
               AS total_score_1,
           0.4 * sentiment_score + 0.4 * rating_score + 0 * frequency_score + 0.2 * recommendation_score
               AS total_score_2
    FROM parts
)
SELECT *, (dense_rank() OVER (PARTITION BY category ORDER BY total_score_1 DESC))::INTEGER AS best_rank,
       (dense_rank() OVER (PARTITION BY category ORDER BY total_score_1))::INTEGER AS worst_rank
FROM totals
