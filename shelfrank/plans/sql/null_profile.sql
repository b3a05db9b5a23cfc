WITH fields AS (
    SELECT * EXCLUDE (src_pos, src_file, loaded_at) FROM raw_reviews
), nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS('(.*)')) AS '\1' FROM fields)
    ON COLUMNS(*) INTO NAME column_name VALUE n_null
), blanks AS (
    UNPIVOT (
        SELECT count(nullif(regexp_full_match(COLUMNS('(.*)'), '[\t-\r\x1c-\x1f\x85\p{Z}]*'), false)) AS '\1'
        FROM fields
    )
    ON COLUMNS(*) INTO NAME column_name VALUE n_blank
)
SELECT column_name, n_rows, n_null, n_blank, n_null / nullif(n_rows, 0) AS null_share
FROM (SELECT *, (SELECT count(*) FROM fields) AS n_rows FROM nulls) JOIN blanks USING (column_name)
