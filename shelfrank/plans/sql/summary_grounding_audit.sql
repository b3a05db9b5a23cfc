-- uses: clean_summaries, clean_reviews
WITH worded AS (
    SELECT product_id, regexp_extract_all(lower(product_name), '[a-z]{3,}') AS named,
           regexp_extract_all(lower(review_title || ' ' || review_text), '[a-z]{3,}') AS said
    FROM clean_reviews
), opinions AS (
    SELECT coalesce(list(term) FILTER (polarity > 0), []) AS praise,
           coalesce(list(term) FILTER (polarity < 0), []) AS complaints
    FROM sentiment_words
), products AS (
    SELECT product_id, count(*) AS n_reviews, list_distinct(flatten(list(named || said))) AS known,
           count(*) FILTER (list_has_any(said, complaints)) AS n_complaining
    FROM worded, opinions
    GROUP BY product_id
)
SELECT product_id, coalesce(n_reviews, 0) AS n_reviews,
       (len(words) - len(unsupported)) / nullif(len(words), 0) AS supported_share,
       list_sort([word FOR word IN unsupported IF list_contains(praise, word)]) AS unsupported_praise,
       coalesce(n_complaining, 0) AS n_complaining,
       coalesce(n_complaining, 0) > 0 AND NOT list_has_any(words, complaints) AS omits_drawbacks
FROM (
    SELECT *, list_distinct(regexp_extract_all(lower(summary), '[a-z]{3,}')) AS words,
           [word FOR word IN words IF NOT list_contains(coalesce(known, []), word)] AS unsupported
    FROM clean_summaries LEFT JOIN products USING (product_id)
), opinions
