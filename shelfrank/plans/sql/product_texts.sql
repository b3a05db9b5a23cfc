WITH stripped AS (
    SELECT src_pos, product_id, product_keys,
           coalesce(regexp_replace(product_name, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '')
               AS n,
           coalesce(regexp_replace(product_keys, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '')
               AS k
    FROM raw_reviews
), described AS (
    SELECT *, if(k = '', n, n || '. ' || k) AS description,
           regexp_replace(lower(n), '[^a-z0-9]+', ' ', 'g').trim(' ')
               .replace('amazon', '').replace('fire', '').replace('kindle', '').replace('echo', '')
               .replace('new', '').replace('all', '').replace('thgeneration', '').trim(' ') AS clean_name,
           clean_name || ' ' || coalesce(product_keys, '') AS padded
    FROM stripped
)
SELECT src_pos, product_id, description, clean_name,
       regexp_replace(padded, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS product_text
FROM described
WHERE description <> ''
QUALIFY src_pos = min(src_pos) OVER (PARTITION BY description)
