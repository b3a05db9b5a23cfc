-- uses: merged_texts
-- DuckDB lower-cases letter by letter, so Unicode's rules for a final sigma and a dotted capital I are spelled out.
WITH lowered AS (
    SELECT src_pos, product_id,
           regexp_replace(merged_text, '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g').replace('İ', 'i' || chr(775)).lower() AS text
    FROM raw_reviews JOIN merged_texts USING (src_pos)
), plain AS (
    SELECT src_pos, product_id,
           regexp_replace(text, '[^\p{L}\p{N}\t-\r\x1c-\x1f\x85\p{Z}_''.,!?-]', ' ', 'g') AS text
    FROM lowered
)
SELECT min(src_pos) AS src_pos, first(product_id ORDER BY src_pos) AS product_id,
       trim(regexp_replace(text, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), ' ') AS clean_text, count(*) AS n_rows
FROM plain
WHERE clean_text <> ''
GROUP BY clean_text
