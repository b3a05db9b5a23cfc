-- uses: first_copies, merged_texts, resolve_sentiment
SELECT src_pos, product_id, merged_text, sentiment, confidence, star_label
FROM first_copies JOIN merged_texts USING (src_pos) LEFT JOIN resolve_sentiment USING (src_pos)
WHERE merged_text <> ''
QUALIFY src_pos = min(src_pos) OVER (PARTITION BY merged_text)
