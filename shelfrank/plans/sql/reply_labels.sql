-- Each distinct usable classifier reply with its winning label.
WITH entries AS (
    SELECT reply_id, src_pos, scored_at, unnest(scores) AS entry, generate_subscripts(scores, 1) AS place
    FROM sentiment_replies
)
SELECT reply_id, src_pos, scored_at,
       CASE WHEN lower(entry.label) IN ('negative', 'label_0') THEN 'negative'
            WHEN lower(entry.label) IN ('neutral', 'label_1') THEN 'neutral'
            WHEN lower(entry.label) IN ('positive', 'label_2') THEN 'positive'
            WHEN place = 1 THEN 'negative' WHEN place = 3 THEN 'positive' ELSE 'neutral' END AS sentiment,
       entry.score AS confidence
FROM entries
WHERE NOT isnan(entry.score)
QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY entry.score DESC, place) = 1
