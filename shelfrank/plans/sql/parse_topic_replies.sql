WITH replies AS (
    SELECT run_id, call_stage, batch_no,
           [regexp_replace(piece, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')
            FOR piece IN string_split(reply_text, ',')] AS pieces
    FROM model_calls
    WHERE call_stage IN ('topics', 'merge') AND error_text IS NULL AND reply_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, call_stage, batch_no ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT run_id, call_stage, batch_no, generate_subscripts(items, 1)::INTEGER AS item_no, unnest(items) AS topic
FROM (SELECT *, [piece FOR piece IN pieces IF piece <> ''] AS items FROM replies)
