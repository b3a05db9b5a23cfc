-- uses: first_copies
SELECT src_pos, product_id, product_name, image_urls, primary_categories, review_date, username, review_title,
       review_text, rating, do_recommend, did_purchase, num_helpful,
       'Name: ' || product_name || ' Title: ' || review_title || ' Review: ' || review_text AS name_title_text
FROM first_copies
WHERE is_complete AND is_named
