-- uses: product_scorecard, pick_best_worst
WITH second AS (
    SELECT *, (dense_rank() OVER (PARTITION BY category ORDER BY total_score_2 DESC))::INTEGER AS rank_2,
           dense_rank() OVER (PARTITION BY category ORDER BY total_score_2) AS from_bottom
    FROM product_scorecard
)
SELECT product_id, category, best_rank AS rank_1, rank_2, best_rank - rank_2 AS rank_gain,
       coalesce(side, 'none') AS side_1,
       CASE WHEN rank_2 <= 3 THEN 'best' WHEN from_bottom <= 3 THEN 'worst' ELSE 'none' END AS side_2
FROM second LEFT JOIN pick_best_worst USING (product_id, category)
