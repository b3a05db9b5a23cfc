-- uses: export_product_report
SELECT 1 AS stage_no, 'clean_reviews' AS stage_name, count(*) AS n_rows, true AS reused FROM clean_reviews
UNION ALL SELECT 2, 'resolve_sentiment', count(*), true FROM resolve_sentiment
UNION ALL SELECT 3, 'assign_review_categories', count(*), true FROM assign_review_categories
UNION ALL SELECT 4, 'product_scorecard', count(*), false FROM product_scorecard
UNION ALL SELECT 5, 'product_leaderboard', count(*), false FROM product_leaderboard
UNION ALL SELECT 6, 'export_product_report', count(*), false FROM export_product_report
