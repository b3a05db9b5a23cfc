-- uses: product_leaderboard, clean_summaries
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY category, side_rank, product_id))::INTEGER AS record_no,
       category, product_name, image_urls, summary_reviews_string, summary
FROM product_leaderboard LEFT JOIN clean_summaries USING (product_id)
