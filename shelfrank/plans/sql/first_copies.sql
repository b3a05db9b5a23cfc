-- The first row of each review, with its numbers read and how many copies it has.
SELECT * REPLACE (numbers[1] AS rating, coalesce(numbers[2], 0) AS do_recommend,
                  coalesce(numbers[3], 0) AS did_purchase, coalesce(numbers[4], 0) AS num_helpful),
       review_text IS NOT NULL AND review_title IS NOT NULL AND numbers[1] IS NOT NULL AS is_complete,
       coalesce(product_name <> 'nan', false) AS is_named,
       CASE WHEN numbers[1] IN (1, 2) THEN 'negative' WHEN numbers[1] = 3 THEN 'neutral'
            WHEN numbers[1] IN (4, 5) THEN 'positive' END AS star_label
FROM (
    SELECT *, count(*) OVER review AS n_copies,
           [CASE WHEN lower(trim(n, ' ')) = 'true' THEN 1 WHEN lower(trim(n, ' ')) = 'false' THEN 0
                 ELSE try_cast(regexp_extract(n, '^ *(-?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INTEGER) END
            FOR n IN [rating, do_recommend, did_purchase, num_helpful]] AS numbers
    FROM raw_reviews
    WINDOW review AS (PARTITION BY product_id, date_added, date_updated, review_text, review_title, username)
    QUALIFY src_pos = min(src_pos) OVER review
)
