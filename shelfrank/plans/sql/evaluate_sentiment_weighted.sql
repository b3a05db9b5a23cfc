-- uses: label_pairs
WITH classes AS (
    SELECT count(*) FILTER (true_label = class_name) AS support,
           count(*) FILTER (predicted_label = class_name) AS predicted,
           count(*) FILTER (true_label = predicted_label) AS matches,
           if(matches = 0, 0, matches / predicted) AS p, if(matches = 0, 0, matches / support) AS r
    FROM (SELECT *, unnest(list_distinct([true_label, predicted_label])) AS class_name FROM label_pairs)
    GROUP BY class_name
)
SELECT coalesce(sum(support), 0)::BIGINT AS n_reviews, sum(matches) / sum(support) AS accuracy,
       sum(p * support) / sum(support) AS weighted_precision, sum(r * support) / sum(support) AS weighted_recall,
       sum(if(matches = 0, 0, 2 * p * r / (p + r)) * support) / sum(support) AS weighted_f1
FROM classes
