-- uses: label_pairs, annotate_reviews
WITH judged AS (
    SELECT final_category AS category, true_label, predicted_label,
           unnest(list_distinct([true_label, predicted_label])) AS class_name
    FROM annotate_reviews JOIN label_pairs USING (src_pos)
    WHERE final_category IS NOT NULL AND 'nan' NOT IN (true_label, predicted_label)
), classes AS (
    SELECT category, count(*) FILTER (true_label = class_name) AS support,
           count(*) FILTER (predicted_label = class_name) AS predicted,
           count(*) FILTER (true_label = predicted_label) AS matches,
           if(matches = 0, 0, matches / predicted) AS p, if(matches = 0, 0, matches / support) AS r
    FROM judged
    GROUP BY category, class_name
)
SELECT category, sum(support)::BIGINT AS n_reviews, sum(matches) / sum(support) AS accuracy,
       avg(p) AS macro_precision, avg(r) AS macro_recall, avg(if(matches = 0, 0, 2 * p * r / (p + r))) AS macro_f1
FROM classes
GROUP BY category
