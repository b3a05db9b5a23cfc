-- uses: assign_review_categories
SELECT category, count(*) AS n_reviews, avg(cosine) AS mean_cosine, min(cosine) AS min_cosine,
       max(cosine) AS max_cosine, max(src_pos) AS last_src_pos
FROM assign_review_categories
GROUP BY category
