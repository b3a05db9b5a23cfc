-- uses: labelled_reviews, product_scorecard, pick_best_worst
SELECT src_pos, product_id, sentiment,
       floor(20 * (if(sentiment = 'positive', positive_ratio, negative_ratio) / (positive_ratio + negative_ratio)))
           ::INTEGER AS quota,
       (row_number() OVER (PARTITION BY product_id, sentiment ORDER BY num_helpful DESC, src_pos))::INTEGER
           AS evidence_rank,
       num_helpful, name_title_text
FROM labelled_reviews JOIN product_scorecard USING (product_id) SEMI JOIN pick_best_worst USING (product_id)
WHERE sentiment IN ('positive', 'negative')
QUALIFY evidence_rank <= quota
