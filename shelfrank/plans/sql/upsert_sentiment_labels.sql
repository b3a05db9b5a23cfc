-- uses: reply_labels
SELECT src_pos, reply_id, scored_at, sentiment, confidence
FROM reply_labels
QUALIFY row_number() OVER (PARTITION BY src_pos ORDER BY scored_at DESC, reply_id DESC) = 1
