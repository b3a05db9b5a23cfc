-- uses: first_copies
SELECT r.src_file, count(*) AS n_raw,
       count(*) FILTER (f.src_pos IS NULL) AS n_duplicate,
       count(*) FILTER (NOT is_complete) AS n_incomplete,
       count(*) FILTER (is_complete AND NOT is_named) AS n_unnamed,
       count(*) FILTER (is_complete AND is_named) AS n_clean
FROM raw_reviews r LEFT JOIN first_copies f ON r.src_pos = f.src_pos
GROUP BY r.src_file
