-- uses: clean_reviews, resolve_sentiment
SELECT (row_number() OVER (ORDER BY src_pos))::INTEGER AS row_no, src_pos, product_id, rating, num_helpful,
       review_title, review_text
FROM clean_reviews JOIN resolve_sentiment USING (src_pos)
WHERE sentiment = 'negative' AND product_id = (
    SELECT product_id FROM clean_reviews WHERE product_id IS NOT NULL
    GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1
)
QUALIFY row_no <= 100
