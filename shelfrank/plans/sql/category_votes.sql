-- uses: clean_reviews, assign_review_categories
SELECT product_id, category AS review_category, count(*) AS n_votes
FROM clean_reviews JOIN assign_review_categories USING (src_pos)
WHERE product_id IS NOT NULL
GROUP BY ALL
