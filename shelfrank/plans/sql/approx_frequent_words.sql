SELECT word, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_words
FROM (SELECT unnest(regexp_extract_all(lower(review_text), '[a-z]{3,}')) AS word FROM raw_reviews)
GROUP BY word
QUALIFY approx_count * 500 >= total_words
