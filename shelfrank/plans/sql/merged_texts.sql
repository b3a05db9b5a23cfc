-- The stripped title and text of every raw review as one text.
SELECT src_pos,
       concat_ws('. ',
           nullif(regexp_replace(review_title, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ''),
           nullif(regexp_replace(review_text, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '')
       ) AS merged_text
FROM raw_reviews
