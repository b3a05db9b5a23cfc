-- uses: reply_labels
SELECT reply_id, src_pos, product_id, sentiment, confidence,
       (epoch_us(scored_at) - epoch_us(loaded_at)) // 1000000 AS delay_seconds
FROM reply_labels JOIN raw_reviews USING (src_pos)
WHERE epoch_us(scored_at) - epoch_us(loaded_at) BETWEEN 0 AND 86400000000
