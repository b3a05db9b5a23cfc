-- uses: pick_best_worst, select_evidence
SELECT product_id, side, category, side_rank, total_score_1, category || '_' || product_id AS category_id, n_reviews,
       product_name, image_urls, count(src_pos)::INTEGER AS n_evidence,
       coalesce(string_agg(name_title_text, ' ' ORDER BY sentiment = 'negative', evidence_rank), '')
           AS summary_reviews_string
FROM pick_best_worst LEFT JOIN select_evidence USING (product_id)
GROUP BY ALL
