-- uses: clean_reviews, resolve_sentiment, usable_vectors
WITH outputs AS (
    SELECT DISTINCT 'sentiment' AS annotation, src_pos, src_pos IN (SELECT src_pos FROM resolve_sentiment) AS usable
    FROM sentiment_replies
    UNION ALL
    SELECT 'vector', src_pos, src_pos IN (SELECT src_pos FROM usable_vectors) FROM review_vectors
), placed AS (
    SELECT *, src_pos IN (SELECT src_pos FROM clean_reviews) AS clean,
           src_pos IN (SELECT src_pos FROM raw_reviews) AS raw
    FROM outputs
), counts AS (
    SELECT annotation, (SELECT count(*) FROM clean_reviews) AS n_clean,
           count(*) FILTER (clean AND usable) AS n_matched, count(*) FILTER (clean AND NOT usable) AS n_unusable,
           count(*) FILTER (raw AND NOT clean) AS n_dropped, count(*) FILTER (NOT raw) AS n_orphaned
    FROM (VALUES ('sentiment'), ('vector')) kinds(annotation) LEFT JOIN placed USING (annotation)
    GROUP BY annotation
)
SELECT annotation, n_clean, n_matched, n_unusable, n_clean - n_matched - n_unusable AS n_missing, n_dropped, n_orphaned
FROM counts
