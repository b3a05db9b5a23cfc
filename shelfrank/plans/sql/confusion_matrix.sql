-- uses: label_pairs
WITH cells AS (
    SELECT true_label, predicted_label, count(*) AS n FROM label_pairs WHERE is_named GROUP BY ALL
), found AS (
    SELECT list_distinct(list(true_label) || list(predicted_label)) AS labels FROM cells
), grid AS (
    SELECT true_label, unnest(labels) AS predicted_label FROM (SELECT labels, unnest(labels) AS true_label FROM found)
)
SELECT true_label, predicted_label, coalesce(n, 0) AS n_reviews,
       coalesce(n / sum(n) OVER (PARTITION BY true_label), 0) AS true_share
FROM grid LEFT JOIN cells USING (true_label, predicted_label)
