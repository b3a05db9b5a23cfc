-- uses: category_votes
SELECT product_id, first(review_category ORDER BY n_votes DESC, review_category) AS category, max(n_votes) AS n_votes,
       sum(n_votes)::BIGINT AS total_votes, count(*)::INTEGER AS n_categories
FROM category_votes
GROUP BY product_id
