-- uses: labelled_reviews, majority_category
SELECT src_pos, product_id, rating, sentiment, review_category, category AS final_category
FROM labelled_reviews LEFT JOIN majority_category USING (product_id)
