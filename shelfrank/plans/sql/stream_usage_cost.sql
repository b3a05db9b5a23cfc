SELECT to_timestamp(floor(epoch(called_at) / 3600) * 3600) AS hour_start, call_stage, count(*) AS n_calls,
       count(error_text) AS n_failed, coalesce(sum(token_usage.total_tokens), 0)::BIGINT AS total_tokens,
       total_tokens * if(call_stage = 'topics', 0.15, 0.02) / 1000000 AS cost
FROM (SELECT DISTINCT ON (call_id) * FROM model_calls)
WHERE call_stage IN ('topics', 'embedding')
GROUP BY hour_start, call_stage
