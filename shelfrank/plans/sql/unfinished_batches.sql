SELECT run_id, call_stage, batch_no, count(DISTINCT call_id) AS n_attempts, max(called_at) AS last_called_at,
       last(error_text ORDER BY called_at, call_id) AS last_error
FROM model_calls
GROUP BY ALL
HAVING count(error_text) = count(*)
