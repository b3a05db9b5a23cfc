-- uses: labelled_reviews, majority_category
WITH reviews AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, product_name) AS name_uses,
           count(image_urls) OVER (PARTITION BY product_id, image_urls) AS image_uses
    FROM labelled_reviews JOIN majority_category USING (product_id)
)
SELECT product_id, category, count(*) AS n_reviews,
       count(*) FILTER (sentiment = 'positive') AS n_positive,
       count(*) FILTER (sentiment = 'negative') AS n_negative,
       count(*) FILTER (sentiment = 'neutral') AS n_neutral,
       sum(did_purchase)::BIGINT AS n_purchased, sum(do_recommend)::BIGINT AS n_recommended,
       sum(num_helpful)::BIGINT AS sum_helpful, sum(rating) / count(*) AS mean_rating,
       first(product_name ORDER BY name_uses DESC, product_name) AS product_name,
       first(image_urls ORDER BY image_uses DESC, image_urls) AS image_urls
FROM reviews
GROUP BY product_id, category
