-- uses: clean_reviews, resolve_sentiment
WITH months AS (
    SELECT product_id, regexp_extract(review_date, '^[0-9]{4}-(0[1-9]|1[0-2])') AS review_month, count(*) AS n_reviews,
           avg(rating) AS mean_rating,
           sum(CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS balance
    FROM clean_reviews LEFT JOIN resolve_sentiment USING (src_pos)
    WHERE product_id IS NOT NULL AND review_month <> ''
    GROUP BY ALL
)
SELECT product_id, review_month, n_reviews, mean_rating, balance / n_reviews AS sentiment_score,
       lag(balance / n_reviews) OVER so_far AS previous_score,
       sum(balance) OVER so_far / sum(n_reviews) OVER so_far AS running_score
FROM months
WINDOW so_far AS (PARTITION BY product_id ORDER BY review_month)
