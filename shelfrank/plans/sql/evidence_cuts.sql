-- What the length limit of a summary request leaves of each product's evidence.
-- uses: product_leaderboard, select_evidence
WITH ends AS (
    SELECT product_id, sentiment,
           length(string_agg(name_title_text, ' ')
                  OVER (PARTITION BY product_id ORDER BY sentiment = 'negative', evidence_rank)) AS text_end
    FROM select_evidence
)
SELECT product_id, side, substr(summary_reviews_string, 1, 3500) AS evidence_cut,
       length(substr(summary_reviews_string, 3501)) AS n_chars_lost,
       (count(*) FILTER (text_end > 3500 AND sentiment = 'positive'))::INTEGER AS n_positive_lost,
       (count(*) FILTER (text_end > 3500 AND sentiment = 'negative'))::INTEGER AS n_negative_lost
FROM product_leaderboard LEFT JOIN ends USING (product_id)
GROUP BY ALL
