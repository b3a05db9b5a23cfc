-- uses: label_pairs
WITH bins AS (
    SELECT predicted_label AS sentiment, least(floor(10 * confidence), 9)::INTEGER AS bin_no, count(*) AS n_reviews,
           avg(confidence) AS mean_confidence, count(*) FILTER (true_label = predicted_label) AS agreeing
    FROM label_pairs
    WHERE is_named AND true_label <> 'nan' AND confidence BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT sentiment, bin_no, n_reviews, mean_confidence, agreeing / n_reviews AS agreement,
       sum(n_reviews) OVER kept / sum(n_reviews) OVER (PARTITION BY sentiment) AS kept_share,
       sum(agreeing) OVER kept / sum(n_reviews) OVER kept AS kept_agreement
FROM bins
WINDOW kept AS (PARTITION BY sentiment ORDER BY bin_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
