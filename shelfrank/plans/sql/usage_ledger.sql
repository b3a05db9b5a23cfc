WITH batches AS (
    SELECT run_id, call_stage, batch_no, count(*) AS n_calls, count(error_text) AS n_failed,
           coalesce(sum(token_usage.input_tokens), 0)::BIGINT AS input_tokens,
           coalesce(sum(token_usage.output_tokens), 0)::BIGINT AS output_tokens,
           coalesce(sum(token_usage.total_tokens), 0)::BIGINT AS total_tokens
    FROM (SELECT DISTINCT ON (call_id) * FROM model_calls)
    WHERE call_stage IN ('topics', 'embedding')
    GROUP BY ALL
)
SELECT *, if(call_stage = 'topics', total_tokens * 0.00000015, round(total_tokens * 0.00000002, 6))::DOUBLE AS cost,
       (sum(total_tokens) OVER (PARTITION BY run_id, call_stage ORDER BY batch_no))::BIGINT AS running_tokens,
       running_tokens * if(call_stage = 'topics', 0.15, 0.02) / 1000000 AS running_cost
FROM batches
