-- uses: clean_reviews, assign_review_categories
SELECT product_id, count(*) AS n_reviews, histogram(product_name)::MAP(VARCHAR, BIGINT) AS name_counts,
       coalesce(histogram(category), MAP {})::MAP(VARCHAR, BIGINT) AS category_counts
FROM clean_reviews LEFT JOIN assign_review_categories USING (src_pos)
WHERE product_id IS NOT NULL
GROUP BY product_id
