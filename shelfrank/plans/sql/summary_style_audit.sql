-- uses: clean_summaries
SELECT product_id, len(regexp_extract_all(summary, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))::INTEGER AS n_words,
       regexp_matches(lower(summary), '^(reviewers mention|users report)') AS neutral_opening,
       len([phrase
            FOR phrase IN ['customers are satisfied', 'customers love', 'highly recommended', 'excellent',
                           'great value']
            IF contains(lower(summary), phrase)])::INTEGER AS n_banned,
       n_words BETWEEN 1 AND 50 AND n_banned = 0 AS passes
FROM clean_summaries
