-- uses: product_scorecard, product_stats
SELECT product_id, if(best_rank <= 3, 'best', 'worst') AS side, category,
       if(best_rank <= 3, best_rank, worst_rank) AS side_rank, total_score_1, n_reviews, product_name, image_urls
FROM product_scorecard JOIN product_stats USING (product_id, category, n_reviews)
WHERE best_rank <= 3 OR worst_rank <= 3
