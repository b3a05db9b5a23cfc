-- uses: clean_reviews, resolve_sentiment, usable_vectors
SELECT 'sentiment' AS annotation, src_pos, (row_number() OVER (ORDER BY src_pos) + 15) // 16 AS batch_no,
       substr(regexp_replace(text, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), 1, 1000)
           AS model_input
FROM (SELECT src_pos, review_title || ' ' || review_text AS text FROM clean_reviews)
ANTI JOIN resolve_sentiment USING (src_pos)
UNION ALL
SELECT 'vector', src_pos, (row_number() OVER (ORDER BY src_pos) + 99) // 100, name_title_text
FROM clean_reviews ANTI JOIN usable_vectors USING (src_pos)
