-- uses: majority_category
WITH fields AS (
    SELECT category, unnest([product_name, product_keys]) AS text
    FROM product_listings JOIN majority_category USING (product_id)
), counts AS (
    SELECT category, word, count(*) AS n_occurrences
    FROM (SELECT category, unnest(regexp_extract_all(lower(text), '[a-z]{3,}')) AS word FROM fields)
    GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY n_occurrences DESC, word))::INTEGER AS word_rank,
       word, n_occurrences
FROM counts
QUALIFY word_rank <= 5
