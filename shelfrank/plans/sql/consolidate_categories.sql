-- uses: parse_topic_replies
WITH named AS (
    SELECT run_id, batch_no, lower(topic) AS category, count(DISTINCT batch_no) OVER (PARTITION BY run_id) AS of_run
    FROM parse_topic_replies
    WHERE call_stage = 'topics'
), counts AS (
    SELECT run_id, category, of_run, count(DISTINCT batch_no) AS n_batches FROM named GROUP BY ALL
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY n_batches DESC, category))::INTEGER AS category_no,
       category, n_batches, n_batches / of_run AS batch_share
FROM counts
QUALIFY category_no <= 6
