-- uses: pick_best_worst
SELECT * EXCLUDE (product_name, image_urls) FROM pick_best_worst
