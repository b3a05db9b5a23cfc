-- The star label and the saved sentiment of every complete review.
-- uses: first_copies, resolve_sentiment
SELECT src_pos, is_named, confidence,
       coalesce(star_label, 'nan') AS true_label, coalesce(sentiment, 'nan') AS predicted_label
FROM first_copies LEFT JOIN resolve_sentiment USING (src_pos)
WHERE is_complete
