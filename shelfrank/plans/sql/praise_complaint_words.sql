-- uses: clean_reviews, resolve_sentiment
WITH reviews AS (
    SELECT product_id, sentiment, list_distinct(regexp_extract_all(lower(review_text), '[a-z]{3,}')) AS words,
           count(*) OVER (PARTITION BY product_id, sentiment) AS own,
           count(*) OVER (PARTITION BY product_id) - own AS opposite
    FROM clean_reviews JOIN resolve_sentiment USING (src_pos)
    WHERE product_id IS NOT NULL AND sentiment <> 'neutral'
), counts AS (
    SELECT product_id, sentiment, word, own, opposite, count(*) AS n_reviews
    FROM (SELECT *, unnest(words) AS word FROM reviews WHERE opposite > 0 AND own + opposite >= 5)
    GROUP BY ALL
), gaps AS (
    SELECT *, n_reviews * opposite - (sum(n_reviews) OVER (PARTITION BY product_id, word) - n_reviews) * own AS gap
    FROM counts
)
SELECT product_id, sentiment,
       (row_number() OVER (PARTITION BY product_id, sentiment ORDER BY gap DESC, word))::INTEGER AS word_rank,
       word, n_reviews, gap / (own * opposite) AS share_gap
FROM gaps
WHERE gap > 0
QUALIFY word_rank <= 5
