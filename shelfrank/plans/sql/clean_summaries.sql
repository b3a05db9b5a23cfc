WITH repaired AS (
    SELECT product_id, draft_id,
           regexp_replace(draft_text, '<[^>]+>', '', 'g')
               .regexp_replace('^[a-zA-Z]\.[\t-\r\x1c-\x1f\x85\p{Z}]*', '')
               .regexp_replace('\.[\t-\r\x1c-\x1f\x85\p{Z}]*,', '.', 'g')
               .regexp_replace('\n+', ' ', 'g') AS text
    FROM summary_drafts
    WHERE draft_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY drafted_at DESC, draft_id DESC) = 1
)
SELECT product_id, draft_id,
       regexp_replace(text, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS summary
FROM repaired
