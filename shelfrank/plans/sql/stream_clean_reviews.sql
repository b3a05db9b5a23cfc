-- uses: clean_reviews, first_copies
SELECT src_pos, c.product_id, c.rating, c.do_recommend, c.did_purchase, c.num_helpful, name_title_text, n_copies
FROM clean_reviews c JOIN first_copies USING (src_pos)
