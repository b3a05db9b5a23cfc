WITH sides AS (
    SELECT 'new' AS side, * FROM raw_reviews
    UNION ALL
    SELECT 'old', * FROM raw_reviews WHERE loaded_at < (SELECT max(loaded_at) FROM raw_reviews)
), firsts AS (
    SELECT *, [CASE WHEN lower(trim(n, ' ')) = 'true' THEN 1 WHEN lower(trim(n, ' ')) = 'false' THEN 0
                    ELSE try_cast(regexp_extract(n, '^ *(-?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INTEGER) END
               FOR n IN [rating, do_recommend, num_helpful]] AS numbers
    FROM sides
    QUALIFY src_pos = min(src_pos)
        OVER (PARTITION BY side, product_id, date_added, date_updated, review_text, review_title, username)
), totals AS (
    SELECT side, product_id,
           [count(*), sum(numbers[1]), coalesce(sum(numbers[2]), 0), coalesce(sum(numbers[3]), 0)]::BIGINT[] AS sums
    FROM firsts
    WHERE product_id IS NOT NULL AND review_text IS NOT NULL AND review_title IS NOT NULL
      AND numbers[1] IS NOT NULL AND product_name <> 'nan'
    GROUP BY side, product_id
), compared AS (
    SELECT product_id, max(sums) FILTER (side = 'old') AS stored, max(sums) FILTER (side = 'new') AS fresh
    FROM totals
    GROUP BY product_id
)
SELECT product_id, coalesce(fresh[1], 0) AS n_reviews, coalesce(fresh[2], 0) AS sum_rating,
       coalesce(fresh[3], 0) AS n_recommended, coalesce(fresh[4], 0) AS sum_helpful,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN fresh IS NULL THEN 'deleted'
            WHEN stored <> fresh THEN 'updated' ELSE 'unchanged' END AS change_type
FROM compared
