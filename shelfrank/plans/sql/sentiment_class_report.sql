-- uses: label_pairs
WITH classes AS (
    SELECT class_name, count(*) FILTER (true_label = class_name) AS n,
           count(*) FILTER (predicted_label = class_name) AS predicted,
           count(*) FILTER (true_label = predicted_label) AS matches,
           if(matches = 0, 0, matches / predicted) AS p, if(matches = 0, 0, matches / n) AS r,
           if(matches = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, unnest(list_distinct([true_label, predicted_label])) AS class_name FROM label_pairs WHERE is_named)
    GROUP BY class_name
), report AS (
    SELECT class_name, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes
    UNION ALL SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n) FROM classes
    UNION ALL SELECT 'accuracy', sum(matches) / sum(n), sum(matches) / sum(n), sum(matches) / sum(n), sum(n)
              FROM classes
)
SELECT * REPLACE (support::BIGINT AS support) FROM report WHERE support IS NOT NULL
