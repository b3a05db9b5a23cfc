-- uses: upsert_sentiment_labels
SELECT src_pos, reply_id, sentiment, confidence FROM upsert_sentiment_labels
