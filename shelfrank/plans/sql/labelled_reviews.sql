-- Every clean review with its saved sentiment and its own category.
-- uses: clean_reviews, resolve_sentiment, assign_review_categories
SELECT clean_reviews.*, sentiment, category AS review_category, cosine
FROM clean_reviews LEFT JOIN resolve_sentiment USING (src_pos) LEFT JOIN assign_review_categories USING (src_pos)
