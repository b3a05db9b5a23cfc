-- uses: product_stats, product_scorecard
SELECT *, category || '_' || product_id AS category_id
FROM product_stats JOIN product_scorecard USING (product_id, category, n_reviews)
ORDER BY category DESC, total_score_1 DESC, product_id
