WITH split AS (
    SELECT src_pos, regexp_extract_all(lower(substr(review_text, 1, 512)), '\p{L}+') AS words FROM raw_reviews
), placed AS (
    SELECT src_pos, unnest(words) AS term, unnest(list_prepend('', words)) AS previous FROM split
), matches AS (
    SELECT src_pos, if(previous IN ('not', 'no', 'never'), -polarity, polarity) AS score
    FROM placed JOIN sentiment_words USING (term)
)
SELECT src_pos, count(score)::INTEGER AS n_matches, coalesce(sum(score), 0)::BIGINT AS word_score,
       CASE WHEN word_score > 0 THEN 'positive' WHEN word_score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM raw_reviews LEFT JOIN matches USING (src_pos)
GROUP BY src_pos
